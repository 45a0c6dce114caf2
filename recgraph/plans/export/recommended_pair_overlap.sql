-- uses: recommendation_edges, rolling_channel_audience, rolling_channel_overlap
SELECT DISTINCT
    recommendation_date,
    seed_channel_id,
    recommended_channel_id,
    s.user_count AS seed_user_count,
    t.user_count AS recommended_user_count,
    o.common_users_count AS common_user_count
FROM recommendation_edges
LEFT JOIN rolling_channel_audience s
    ON s.creation_date = recommendation_date AND s.channel_id = seed_channel_id
LEFT JOIN rolling_channel_audience t
    ON t.creation_date = recommendation_date AND t.channel_id = recommended_channel_id
LEFT JOIN rolling_channel_overlap o
    ON o.creation_date = recommendation_date
    AND o.channel_1 = seed_channel_id
    AND o.channel_2 = recommended_channel_id
WHERE seed_channel_id IS NOT NULL AND recommended_channel_id IS NOT NULL

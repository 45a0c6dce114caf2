-- uses: recommendation_edges, channel_leaning
SELECT
    e.*,
    coalesce(s.political_leaning, 'NONE') AS seed_leaning,
    coalesce(t.political_leaning, 'NONE') AS recommended_leaning
FROM recommendation_edges e
LEFT JOIN channel_leaning s
    ON s.related_date = recommendation_date AND s.channel_id = seed_channel_id
LEFT JOIN channel_leaning t
    ON t.related_date = recommendation_date AND t.channel_id = recommended_channel_id

-- uses: recommended_pair_overlap, daily_audience_members, channel_leaning
WITH active AS (
    SELECT day, count(DISTINCT user_id) AS users FROM daily_audience_members GROUP BY day
),
pairs AS (
    SELECT *, coalesce(common_user_count, 0) AS common
    FROM recommended_pair_overlap
    WHERE seed_channel_id <> recommended_channel_id
        AND seed_user_count IS NOT NULL
        AND recommended_user_count IS NOT NULL
)
SELECT
    coalesce(s.political_leaning, 'NONE') AS seed_leaning,
    coalesce(t.political_leaning, 'NONE') AS recommended_leaning,
    count(*) AS pair_days,
    sum(common)::BIGINT AS observed_common,
    sum(seed_user_count * recommended_user_count / users) AS expected_common,
    observed_common / expected_common AS lift,
    avg(common / (seed_user_count + recommended_user_count - common)) AS mean_jaccard
FROM pairs
JOIN active ON day = recommendation_date
LEFT JOIN channel_leaning s ON s.related_date = day AND s.channel_id = seed_channel_id
LEFT JOIN channel_leaning t ON t.related_date = day AND t.channel_id = recommended_channel_id
GROUP BY seed_leaning, recommended_leaning

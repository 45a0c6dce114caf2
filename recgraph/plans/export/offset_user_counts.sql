-- uses: recommendation_edges, channel_share_history
WITH aligned AS (
    SELECT
        'window_end' AS align,
        if(recommendation_date <= DATE '2020-02-13', recommendation_date, NULL) AS day,
        *
    FROM recommendation_edges
    UNION ALL
    SELECT 'report_date', recommendation_date - 7, * FROM recommendation_edges
),
members AS (
    SELECT DISTINCT day, channel_id, user_id
    FROM (SELECT DISTINCT day FROM aligned)
    JOIN channel_share_history ON creation_date BETWEEN day - 59 AND day
),
shared AS (
    SELECT day, one.channel_id AS one, other.channel_id AS other, count(*) AS users
    FROM members one
    JOIN members other USING (day, user_id)
    GROUP BY ALL
)
SELECT
    align,
    recommendation_date,
    seed_video_id,
    rank,
    s.users AS seed_user_count,
    t.users AS recommended_user_count,
    c.users AS common_user_count
FROM aligned e
LEFT JOIN shared s ON s.day = e.day AND s.one = seed_channel_id AND s.other = seed_channel_id
LEFT JOIN shared t
    ON t.day = e.day AND t.one = recommended_channel_id AND t.other = recommended_channel_id
LEFT JOIN shared c ON c.day = e.day AND c.one = seed_channel_id AND c.other = recommended_channel_id

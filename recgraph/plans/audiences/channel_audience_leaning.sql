-- uses: user_channel_shares, latest_leanings
WITH members AS (
    SELECT DISTINCT user_id, channel_id, leaning
    FROM user_channel_shares
    LEFT JOIN latest_leanings USING (channel_id)
    WHERE user_id IS NOT NULL
),
scores AS (
    SELECT own.channel_id, own.user_id, avg((other.leaning = 'RIGHT')::INTEGER) AS score
    FROM members own
    LEFT JOIN members other ON other.user_id = own.user_id AND other.channel_id <> own.channel_id
    GROUP BY ALL
)
SELECT
    channel_id,
    count(*) AS users,
    count(score) AS scored_users,
    count(*) FILTER (score > 0 AND score < 1) AS mixed_users,
    avg(score) AS mean_right_share
FROM scores
GROUP BY ALL

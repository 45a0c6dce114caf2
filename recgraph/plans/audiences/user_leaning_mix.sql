-- uses: user_channel_shares, latest_leanings
SELECT
    user_id,
    count(DISTINCT channel_id) FILTER (leaning = 'LEFT') AS left_channels,
    count(DISTINCT channel_id) FILTER (leaning = 'RIGHT') AS right_channels,
    count(DISTINCT channel_id) FILTER (leaning IS NULL) AS other_channels,
    count(DISTINCT creation_date) AS active_days,
    right_channels / nullif(left_channels + right_channels, 0) AS right_share
FROM user_channel_shares
LEFT JOIN latest_leanings USING (channel_id)
WHERE user_id IS NOT NULL
GROUP BY user_id

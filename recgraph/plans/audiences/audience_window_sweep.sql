-- uses: study_days, user_channel_shares
SELECT
    day AS creation_date,
    channel_id,
    count(DISTINCT user_id) FILTER (s.creation_date = day) AS users_1,
    count(DISTINCT user_id) FILTER (s.creation_date > day - 7) AS users_7,
    count(DISTINCT user_id) FILTER (s.creation_date > day - 30) AS users_30,
    count(DISTINCT user_id) AS users_60
FROM study_days
JOIN user_channel_shares s ON s.creation_date BETWEEN day - 59 AND day
WHERE user_id IS NOT NULL
GROUP BY day, channel_id

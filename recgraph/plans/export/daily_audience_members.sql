-- uses: study_days, user_channel_shares
SELECT DISTINCT day, channel_id, user_id
FROM study_days
JOIN user_channel_shares ON creation_date BETWEEN day - 59 AND day
WHERE user_id IS NOT NULL

-- uses: daily_audience_members
SELECT
    day AS creation_date,
    one.channel_id AS channel_1,
    other.channel_id AS channel_2,
    count(*) AS common_users_count
FROM daily_audience_members one
JOIN daily_audience_members other USING (day, user_id)
GROUP BY ALL

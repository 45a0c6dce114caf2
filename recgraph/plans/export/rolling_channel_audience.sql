-- uses: daily_audience_members
SELECT day AS creation_date, channel_id, count(*) AS user_count
FROM daily_audience_members
GROUP BY ALL

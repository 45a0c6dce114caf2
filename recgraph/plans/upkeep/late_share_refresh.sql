-- uses: study_days, link_host_and_video, rolling_channel_audience
WITH on_time AS (
    SELECT day AS creation_date, v.snippet.channelid AS channel_id, count(DISTINCT user_id) AS users
    FROM url_shares s
    JOIN resolved_urls USING (url)
    JOIN link_host_and_video l USING (validated_url)
    JOIN video_snippets v ON v.id = l.video_id
    JOIN study_days ON s.creation_date BETWEEN day - 59 AND day
    WHERE l.on_site AND user_id IS NOT NULL AND s.retrieved_at::DATE <= s.creation_date + 1
    GROUP BY day, channel_id
)
SELECT creation_date, channel_id, users AS old_user_count, user_count AS new_user_count
FROM rolling_channel_audience
LEFT JOIN on_time USING (creation_date, channel_id)
WHERE users IS DISTINCT FROM user_count

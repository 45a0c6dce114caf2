-- uses: video_shares
SELECT DISTINCT s.user_id, v.snippet.channelid AS channel_id, s.creation_date
FROM video_shares s
JOIN video_snippets v ON v.id = s.video_id
WHERE channel_id IS NOT NULL

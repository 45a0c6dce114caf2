-- uses: video_shares
SELECT DISTINCT s.*, v.snippet.channelid AS channel_id
FROM video_shares s
JOIN video_snippets v ON v.id = s.video_id
WHERE channel_id IS NOT NULL

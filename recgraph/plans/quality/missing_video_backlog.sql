-- uses: video_shares
WITH mentions AS (
    SELECT 'share' AS kind, video_id, creation_date, user_id FROM video_shares
    UNION ALL
    SELECT 'seed', relatedtovideoid, creation_date, NULL FROM related_videos
    UNION ALL
    SELECT 'recommended', id.videoid, creation_date, NULL FROM related_videos
)
SELECT
    video_id,
    count(DISTINCT creation_date) FILTER (kind = 'seed') AS seed_days,
    count(DISTINCT creation_date) FILTER (kind = 'recommended') AS recommended_days,
    count(DISTINCT user_id) AS sharers,
    min(creation_date) AS first_seen
FROM mentions
ANTI JOIN video_snippets v ON v.id = video_id
WHERE video_id <> '' AND creation_date IS NOT NULL
GROUP BY ALL

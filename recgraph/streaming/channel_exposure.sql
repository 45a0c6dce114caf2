WITH placed AS (
    SELECT DISTINCT
        creation_date,
        v.snippet.channelid AS channel_id,
        relatedtovideoid,
        v.id,
        rank
    FROM related_videos r
    JOIN video_snippets v ON v.id = r.id.videoid
)
SELECT
    creation_date,
    channel_id,
    count(*) AS placements,
    count(DISTINCT relatedtovideoid) AS seed_videos,
    min(rank) AS best_rank
FROM placed
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL

-- uses: video_shares
WITH recommended AS (
    SELECT id.videoid AS video_id, min(creation_date) AS first_recommended
    FROM related_videos
    WHERE creation_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    video_id,
    min(creation_date) AS first_shared,
    first_recommended,
    first_recommended - first_shared AS lag_days,
    CASE WHEN first_recommended IS NOT NULL THEN count(DISTINCT user_id) FILTER (
        creation_date BETWEEN first_recommended - 7 AND first_recommended - 1
    ) END AS early_sharers
FROM (SELECT * FROM video_shares FULL JOIN recommended USING (video_id))
WHERE video_id <> ''
GROUP BY video_id, first_recommended

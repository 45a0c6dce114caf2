-- uses: recommendation_edges
WITH pairs AS (
    SELECT
        seed_channel_id,
        recommended_channel_id,
        count(*) AS recommendations,
        count(DISTINCT recommendation_date) AS days,
        count(DISTINCT seed_video_id) AS seed_videos,
        min(rank) AS best_rank,
        avg(rank) AS mean_rank
    FROM recommendation_edges
    WHERE seed_channel_id IS NOT NULL AND recommended_channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    p.*,
    p.recommendations / sum(p.recommendations) OVER (PARTITION BY p.seed_channel_id)
        AS share_of_source,
    coalesce(back.recommendations, 0) AS reverse_recommendations
FROM pairs p
LEFT JOIN pairs back
    ON back.seed_channel_id = p.recommended_channel_id
    AND back.recommended_channel_id = p.seed_channel_id

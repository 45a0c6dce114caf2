-- uses: recommendation_edges
WITH numbered AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY recommendation_date)
            - dense_rank() OVER (PARTITION BY recommended_video_id ORDER BY recommendation_date)
            AS streak
    FROM recommendation_edges
)
SELECT
    recommended_video_id AS video_id,
    min(recommendation_date) AS first_date,
    max(recommendation_date) AS last_date,
    count(DISTINCT recommendation_date) AS crawl_days,
    count(*) AS recommendations,
    count(DISTINCT seed_video_id) AS seed_videos,
    min(rank) AS best_rank
FROM numbered
GROUP BY recommended_video_id, streak

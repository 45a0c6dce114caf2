-- uses: recommendation_edges
WITH places AS (
    SELECT
        seed_video_id,
        recommendation_date AS day,
        recommended_video_id,
        min(rank) AS place,
        dense_rank() OVER (PARTITION BY seed_video_id ORDER BY recommendation_date) AS crawl
    FROM recommendation_edges
    GROUP BY seed_video_id, recommendation_date, recommended_video_id
),
compared AS (
    SELECT
        seed_video_id,
        crawl,
        later.day AS later_day,
        earlier.day AS earlier_day,
        abs(later.place - earlier.place) AS shift
    FROM places later
    FULL JOIN (SELECT * REPLACE (crawl + 1 AS crawl) FROM places) earlier
        USING (seed_video_id, crawl, recommended_video_id)
)
SELECT
    seed_video_id,
    max(later_day) AS recommendation_date,
    max(earlier_day) AS previous_date,
    count(later_day - earlier_day) AS kept,
    count(*) FILTER (earlier_day IS NULL) AS added,
    count(*) FILTER (later_day IS NULL) AS removed,
    kept / count(*) AS jaccard,
    avg(shift) AS mean_rank_shift
FROM compared
GROUP BY seed_video_id, crawl
HAVING recommendation_date IS NOT NULL AND previous_date IS NOT NULL

-- uses: recommendation_edges
WITH lost AS (
    SELECT
        creation_date AS recommendation_date,
        relatedtovideoid AS seed_video_id,
        id.videoid AS recommended_video_id,
        rank
    FROM related_videos
    WHERE creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
    EXCEPT
    SELECT recommendation_date, seed_video_id, recommended_video_id, rank FROM recommendation_edges
),
fetched AS (
    SELECT v.id, count(c.id) AS known_categories
    FROM video_snippets v
    LEFT JOIN video_categories c ON c.id = coalesce(v.snippet.categoryid, 'NULL')
    GROUP BY ALL
)
SELECT
    lost.*,
    CASE
        WHEN s.id IS NULL THEN 'seed_video_missing'
        WHEN t.id IS NULL THEN 'recommended_video_missing'
        WHEN s.known_categories = 0 THEN 'seed_category_unknown'
        WHEN t.known_categories = 0 THEN 'recommended_category_unknown'
        ELSE 'key_conflict'
    END AS reason
FROM lost
LEFT JOIN fetched s ON s.id = seed_video_id
LEFT JOIN fetched t ON t.id = recommended_video_id

-- uses: edge_candidates
SELECT *
FROM (SELECT DISTINCT * FROM edge_candidates)
QUALIFY count(*) OVER (PARTITION BY recommendation_date, seed_video_id, rank) = 1

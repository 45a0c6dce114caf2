-- uses: recommendation_dataset
WITH counted AS (
    SELECT
        recommendation_date,
        count(*) AS recommendations,
        count(COLUMNS(* EXCLUDE (recommendation_date, seed_video_id, rank)))
    FROM recommendation_dataset
    GROUP BY recommendation_date
)
SELECT
    recommendation_date,
    column_name,
    recommendations,
    filled,
    filled / recommendations AS coverage
FROM counted
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (recommendation_date, recommendations))))

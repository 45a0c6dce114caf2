-- uses: recommendation_edges
WITH aged AS (
    SELECT
        category_recommended,
        CASE WHEN regexp_full_match(
            recommended_published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z'
        ) THEN recommendation_date - try_cast(recommended_published_at[:10] AS DATE) END AS age
    FROM recommendation_edges
),
grouped AS (
    SELECT
        category_recommended,
        count(*) AS recommendations,
        count(*) FILTER (age IS NULL) AS undated,
        count(*) FILTER (age < 0) AS future,
        count(*) FILTER (age BETWEEN 0 AND 6) AS first_week,
        list(age ORDER BY age) FILTER (age >= 0) AS ages
    FROM aged
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ages),
    ages[(len(ages) + 1) // 2] AS median_age,
    ages[(9 * len(ages) + 9) // 10] AS p90_age
FROM grouped

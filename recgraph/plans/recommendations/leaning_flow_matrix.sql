-- uses: labelled_edges
WITH flows AS (
    SELECT
        recommendation_date,
        seed_leaning,
        recommended_leaning,
        count(*) AS recommendations,
        sum(if(rank >= 1, 1 / rank, 0)) AS weight
    FROM labelled_edges
    GROUP BY ALL
)
SELECT
    recommendation_date,
    seed_leaning,
    recommended_leaning,
    recommendations,
    recommendations / sum(recommendations) OVER from_camp AS share,
    weight,
    weight / nullif(sum(weight) OVER from_camp, 0) AS weighted_share
FROM flows
WINDOW from_camp AS (PARTITION BY recommendation_date, seed_leaning)

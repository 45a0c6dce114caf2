-- uses: recommendation_edges
SELECT
    recommendation_date AS creation_date,
    recommended_channel_id AS channel_id,
    count(*) AS recommendations
FROM recommendation_edges
WHERE recommended_channel_id IS NOT NULL
GROUP BY ALL

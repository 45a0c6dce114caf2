-- uses: recommendation_edges
WITH ranked AS (
    SELECT
        recommendation_date,
        row_number() OVER (
            PARTITION BY recommendation_date ORDER BY count(*) DESC, recommended_channel_id
        ) AS position,
        recommended_channel_id AS channel_id,
        count(*) AS recommendations,
        count(DISTINCT seed_channel_id) AS seed_channels
    FROM recommendation_edges
    WHERE seed_channel_id <> recommended_channel_id
    GROUP BY recommendation_date, recommended_channel_id
)
SELECT today.*, yesterday.position AS previous_position
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.channel_id = today.channel_id
    AND yesterday.recommendation_date = today.recommendation_date - 1
WHERE today.position <= 10

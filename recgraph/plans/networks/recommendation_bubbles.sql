-- uses: channel_recommendation_graph
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT seed_channel_id AS src, recommended_channel_id AS dst
    FROM channel_recommendation_graph
    WHERE src <> dst
    QUALIFY 10 * recommendations >= sum(recommendations) OVER (PARTITION BY src)
),
reaches(origin, target) AS (
    SELECT node, node
    FROM (
        SELECT unnest([seed_channel_id, recommended_channel_id]) AS node
        FROM channel_recommendation_graph
    )
    UNION
    SELECT origin, dst FROM reaches JOIN strong ON src = target
),
bubbles AS (
    SELECT forth.origin AS channel_id, min(forth.target) AS bubble_id, count(*) AS bubble_size
    FROM reaches forth
    JOIN reaches back ON back.origin = forth.target AND back.target = forth.origin
    GROUP BY ALL
)
SELECT bubbles.*, count(*) = bubble_size AS closed
FROM bubbles
JOIN reaches ON origin = channel_id
GROUP BY channel_id, bubble_id, bubble_size

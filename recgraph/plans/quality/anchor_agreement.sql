WITH verdicts AS (
    SELECT DISTINCT *
    FROM channel_classifications
    WHERE related_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20' AND relationship IS NOT NULL
)
SELECT
    one.graph_channel_id AS anchor_1,
    other.graph_channel_id AS anchor_2,
    one.relationship AS relationship_1,
    other.relationship AS relationship_2,
    count(*) AS channel_days,
    count(DISTINCT related_channel_id) AS channels
FROM verdicts one
JOIN verdicts other USING (related_date, related_channel_id)
WHERE one.graph_channel_id < other.graph_channel_id
GROUP BY ALL

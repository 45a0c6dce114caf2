SELECT
    related_date,
    related_channel_id AS channel_id,
    if(bool_or(relationship = 'OPPOSITION'), 'LEFT', 'RIGHT') AS political_leaning
FROM channel_classifications
WHERE related_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
    AND graph_channel_id = 'CHq7Anchor4mT9xKe2LwZb5r'
    AND related_channel_id IS NOT NULL
    AND relationship IN ('IDENTITY', 'KINSHIP', 'OPPOSITION')
GROUP BY ALL

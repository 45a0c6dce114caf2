SELECT related_date, related_channel_id AS channel_id, graph_channel_id AS anchor_id, relationship
FROM channel_classifications
WHERE related_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'

-- uses: coordinated_sharers
WITH RECURSIVE alike(one, other) AS MATERIALIZED (
    SELECT unnest([user_1, user_2]), unnest([user_2, user_1]) FROM coordinated_sharers
),
connected(user_id, fellow) AS (
    SELECT one, one FROM alike
    UNION
    SELECT user_id, other FROM connected JOIN alike ON one = fellow
)
SELECT user_id, min(fellow) AS ring_id, count(*) AS ring_size
FROM connected
GROUP BY ALL

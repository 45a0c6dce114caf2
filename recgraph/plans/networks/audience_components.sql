-- uses: window_channel_overlap, audience_links
WITH RECURSIVE strong AS MATERIALIZED (
    SELECT channel_1, channel_2
    FROM audience_links
    WHERE common_users >= 3 AND 10 * common_users >= users_1 + users_2 - common_users
),
connected(channel_id, other) AS (
    SELECT channel_1, channel_1 FROM window_channel_overlap
    UNION
    SELECT channel_id, channel_2 FROM connected JOIN strong ON channel_1 = other
)
SELECT channel_id, min(other) AS component_id, count(*) AS component_size
FROM connected
GROUP BY ALL

-- uses: daily_audience_members, sharer_rings
WITH busy AS (
    SELECT user_id
    FROM url_shares
    WHERE user_id IS NOT NULL AND creation_date BETWEEN DATE '2019-12-23' AND DATE '2020-02-20'
    GROUP BY ALL
    HAVING count(*) > 5 * 60 OR count(*) - count(DISTINCT [url]) > 2 * 60
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) > 100 OR user_id IN (FROM busy) AS robot
    FROM daily_audience_members
    LEFT JOIN sharer_rings USING (user_id)
    WHERE day = DATE '2020-02-20'
)
SELECT
    channel_id,
    count(*) AS users,
    count(*) FILTER (robot) AS robots,
    count(ring_id) FILTER (NOT robot) AS ring_members,
    count(DISTINCT coalesce(ring_id, user_id)) FILTER (NOT robot) AS independent_users
FROM members
GROUP BY ALL

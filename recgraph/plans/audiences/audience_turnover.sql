-- uses: daily_audience_members, user_channel_shares
WITH compared AS (
    SELECT day, channel_id, user_id, bool_or(is_today) AS today, bool_or(NOT is_today) AS yesterday
    FROM (
        SELECT day, channel_id, user_id, true AS is_today FROM daily_audience_members
        UNION ALL
        SELECT day + 1, channel_id, user_id, false FROM daily_audience_members
    )
    WHERE day BETWEEN DATE '2019-10-21' AND DATE '2020-02-20'
    GROUP BY ALL
),
first_shares AS (
    SELECT channel_id, user_id, min(creation_date) AS first_share
    FROM user_channel_shares
    GROUP BY ALL
)
SELECT
    day,
    channel_id,
    count(*) FILTER (today AND yesterday) AS retained,
    count(*) FILTER (NOT today) AS expired,
    count(*) FILTER (NOT yesterday AND first_share >= day) AS first_time,
    count(*) FILTER (NOT yesterday AND first_share < day) AS returning_users
FROM compared
JOIN first_shares USING (channel_id, user_id)
GROUP BY ALL

-- uses: channel_share_history, latest_leanings
WITH camps AS (
    SELECT
        user_id,
        date_trunc('month', creation_date)::DATE AS month,
        if(count(DISTINCT leaning) = 2, 'BOTH', coalesce(min(leaning), 'NONE')) AS camp
    FROM channel_share_history
    LEFT JOIN latest_leanings USING (channel_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month, camp FROM camps),
moves AS (
    SELECT
        month,
        coalesce(earlier.camp, 'ABSENT') AS from_camp,
        coalesce(camps.camp, 'ABSENT') AS to_camp,
        count(*) AS users
    FROM earlier
    FULL JOIN camps USING (user_id, month)
    WHERE month BETWEEN DATE '2019-09-01' AND DATE '2020-02-01'
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY month, from_camp) AS share
FROM moves

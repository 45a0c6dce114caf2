-- uses: channel_leaning
WITH starts AS (
    SELECT channel_id, related_date AS valid_from
    FROM channel_leaning
    QUALIFY political_leaning IS DISTINCT FROM
        lag(political_leaning) OVER (PARTITION BY channel_id ORDER BY related_date)
),
spells AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY channel_id ORDER BY valid_from) - 1 AS valid_to
    FROM starts
)
SELECT
    channel_id,
    valid_from,
    valid_to,
    max(related_date) AS last_seen,
    political_leaning,
    count(*) AS labelled_days
FROM spells
JOIN channel_leaning USING (channel_id)
WHERE related_date BETWEEN valid_from AND coalesce(valid_to, related_date)
GROUP BY ALL

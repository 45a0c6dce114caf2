-- uses: kept_snapshots
WITH steps AS (
    SELECT
        *,
        total - lag(total) OVER (PARTITION BY channel_id, counter ORDER BY creation_date) AS step
    FROM (
        SELECT
            channel_id,
            creation_date,
            unnest(['view', 'subscriber', 'video', 'comment']) AS counter,
            unnest([views, subscribers, videos, comments]) AS total
        FROM kept_snapshots
    )
)
SELECT
    channel_id,
    counter,
    count(*) AS snapshots,
    count(*) - count(total) AS null_values,
    sum(greatest(step, 0))::BIGINT AS gain_sum,
    count(*) FILTER (step < 0) AS decreases,
    sum(greatest(-step, 0))::BIGINT AS loss_sum,
    arg_max(total, creation_date) FILTER (total IS NOT NULL)
        - arg_min(total, creation_date) FILTER (total IS NOT NULL) AS net_change,
    net_change - gain_sum + loss_sum AS hidden_change
FROM steps
GROUP BY channel_id, counter

-- uses: channel_daily_stats, daily_exposure
WITH observed AS (
    SELECT s.channel_id, lag_days::BIGINT AS lag_days, coalesce(recommendations, 0) AS x, view_count
    FROM (SELECT *, unnest([0, 1, 7]) AS lag_days FROM channel_daily_stats) s
    LEFT JOIN daily_exposure e
        ON e.channel_id = s.channel_id AND e.creation_date = s.creation_date - s.lag_days
    WHERE s.creation_date - s.lag_days >= DATE '2019-10-20'
)
SELECT
    channel_id,
    lag_days,
    count(*) AS observations,
    sum(x)::BIGINT AS recommendations,
    if(count(DISTINCT x) > 1 AND count(DISTINCT view_count) > 1, corr(view_count, x), NULL)
        AS correlation
FROM observed
GROUP BY ALL
HAVING observations >= 10

-- uses: daily_exposure
WITH placed AS (
    SELECT
        creation_date,
        recommendations AS x,
        count(*) OVER (PARTITION BY creation_date) AS n,
        sum(x) OVER (PARTITION BY creation_date) AS total,
        row_number() OVER largest_first AS place,
        sum(x) OVER largest_first AS running
    FROM daily_exposure
    WINDOW largest_first AS (PARTITION BY creation_date ORDER BY recommendations DESC, channel_id)
)
SELECT
    creation_date AS recommendation_date,
    n AS channels,
    total::BIGINT AS recommendations,
    sum(pow(x / total, 2)) AS hhi,
    sum((n + 1 - 2 * place) * x) / (n * total) AS gini,
    min(place) FILTER (2 * running >= total) AS channels_for_half
FROM placed
GROUP BY creation_date, n, total

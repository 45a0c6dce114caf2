WITH arrivals(source, creation_date, retrieved_at) AS (
    SELECT 'related_videos', creation_date, retrieved_at FROM related_videos
    UNION ALL
    SELECT 'url_shares', creation_date, retrieved_at FROM url_shares
    UNION ALL
    SELECT 'channel_stats', creation_date, retrieved_at FROM channel_stats
),
delays AS (
    SELECT source, retrieved_at::DATE - creation_date AS delay_days, count(*) AS row_count
    FROM arrivals
    WHERE creation_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY source ORDER BY delay_days)
        / sum(row_count) OVER (PARTITION BY source) AS arrived_share
FROM delays

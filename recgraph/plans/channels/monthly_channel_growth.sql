-- uses: channel_daily_stats
WITH monthly AS (
    SELECT
        date_trunc('month', creation_date)::DATE AS month,
        channel_id,
        count(*) AS snapshots,
        sum(view_count)::BIGINT AS view_gain,
        sum(subscriber_count)::BIGINT AS subscriber_gain,
        sum(video_count)::BIGINT AS video_gain,
        sum(comment_count)::BIGINT AS comment_gain,
        arg_max(cumulative_subscriber_count, creation_date)
            FILTER (cumulative_subscriber_count IS NOT NULL) AS closing_subscribers
    FROM channel_daily_stats
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY view_gain DESC) AS view_rank
FROM monthly

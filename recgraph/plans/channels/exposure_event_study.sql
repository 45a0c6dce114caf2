-- uses: kept_snapshots, daily_exposure
WITH gains AS (
    SELECT s.channel_id, s.creation_date, ln(1 + greatest(s.views - p.views, 0)) AS log_gain
    FROM kept_snapshots s
    JOIN kept_snapshots p ON p.channel_id = s.channel_id AND p.creation_date = s.creation_date - 1
    WHERE s.views > 0 AND p.views > 0
),
excesses AS (
    SELECT *, log_gain - avg(log_gain) OVER (PARTITION BY creation_date) AS excess FROM gains
),
onsets AS (
    SELECT channel_id, creation_date AS onset
    FROM daily_exposure e
    WHERE creation_date - 7 >= DATE '2019-10-20' AND NOT EXISTS (
        FROM daily_exposure q
        WHERE q.channel_id = e.channel_id AND e.creation_date - q.creation_date BETWEEN 1 AND 7
    )
),
around AS (
    SELECT channel_id, onset, creation_date - onset AS days_since_onset, excess
    FROM onsets
    JOIN excesses USING (channel_id)
    WHERE abs(creation_date - onset) <= 7
),
baselines AS (
    SELECT channel_id, onset, avg(excess) AS baseline
    FROM around
    WHERE days_since_onset < 0
    GROUP BY ALL
)
SELECT
    days_since_onset,
    count(*) AS onsets,
    avg(excess - baseline) AS mean_log_lift,
    stddev_samp(excess - baseline) / sqrt(count(*)) AS standard_error
FROM around
JOIN baselines USING (channel_id, onset)
GROUP BY ALL

-- uses: previous_counter_values
SELECT
    channel_id,
    previous_date + 1 AS gap_start,
    creation_date - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_days,
    greatest(views - previous_views, 0) AS booked_views,
    booked_views / (missing_days + 1) AS views_per_day
FROM previous_counter_values
WHERE creation_date - previous_date > 1

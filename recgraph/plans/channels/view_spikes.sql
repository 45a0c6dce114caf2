-- uses: previous_counter_values
WITH clean AS (
    SELECT creation_date, channel_id, greatest(views - previous_views, 0) AS view_count
    FROM previous_counter_values
    WHERE previous_date = creation_date - 1 AND views > 0 AND previous_views > 0
),
compared AS (
    SELECT gain.*, count(*) AS baseline_days, median(earlier.view_count) AS baseline
    FROM clean gain
    JOIN clean earlier
        ON earlier.channel_id = gain.channel_id
        AND earlier.creation_date BETWEEN gain.creation_date - 28 AND gain.creation_date - 1
    WHERE gain.creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
    GROUP BY ALL
)
SELECT *, view_count / baseline AS ratio
FROM compared
WHERE baseline_days >= 14 AND baseline > 0 AND view_count > 3 * baseline

-- uses: study_days
SELECT
    day,
    day - 59 AS window_start,
    day AS window_end,
    count(*) FILTER (creation_date = day) AS day_rows,
    count(creation_date) AS window_rows,
    count(DISTINCT user_id) AS window_users,
    60 - count(DISTINCT creation_date) AS empty_days
FROM study_days
LEFT JOIN url_shares ON creation_date BETWEEN day - 59 AND day
GROUP BY day

-- uses: study_days, daily_audience_members, channel_leaning
WITH users AS (
    SELECT
        day,
        user_id,
        count(*) FILTER (political_leaning = 'LEFT') > 0 AS has_left,
        count(*) FILTER (political_leaning = 'RIGHT') > 0 AS has_right
    FROM daily_audience_members m
    LEFT JOIN channel_leaning l ON l.related_date = m.day AND l.channel_id = m.channel_id
    GROUP BY ALL
)
SELECT
    day,
    count(*) FILTER (has_left AND NOT has_right) AS left_only,
    count(*) FILTER (has_right AND NOT has_left) AS right_only,
    count(*) FILTER (has_left AND has_right) AS both_sides,
    count(*) FILTER (NOT has_left AND NOT has_right) AS unlabelled
FROM study_days
LEFT JOIN users USING (day)
GROUP BY ALL

-- uses: channel_daily_stats, channel_leaning, daily_exposure
WITH camps AS (
    SELECT
        s.creation_date AS day,
        coalesce(political_leaning, 'NONE') AS leaning,
        count(*) AS channels,
        coalesce(sum(e.recommendations), 0)::BIGINT AS recommendations,
        sum(view_count)::BIGINT AS view_gain
    FROM channel_daily_stats s
    LEFT JOIN daily_exposure e USING (creation_date, channel_id)
    LEFT JOIN channel_leaning l ON l.related_date = s.creation_date AND l.channel_id = s.channel_id
    GROUP BY ALL
)
SELECT
    *,
    recommendations / nullif(sum(recommendations) OVER one_day, 0) AS recommendation_share,
    view_gain / nullif(sum(view_gain) OVER one_day, 0) AS view_share,
    recommendation_share / nullif(view_share, 0) AS amplification
FROM camps
WINDOW one_day AS (PARTITION BY day)

-- uses: recommendation_edges, rolling_channel_audience, recommended_pair_overlap
-- uses: channel_leaning, channel_daily_stats
SELECT
    e.*,
    sa.user_count AS seed_user_count,
    ta.user_count AS recommended_user_count,
    o.common_user_count,
    sl.political_leaning AS seed_political_leaning,
    tl.political_leaning AS recommended_political_leaning,
    s.view_count AS seed_view_count,
    t.view_count AS recommended_view_count,
    s.cumulative_view_count AS seed_cumulative_view_count,
    t.cumulative_view_count AS recommended_cumulative_view_count,
    s.subscriber_count AS seed_subscriber_count,
    t.subscriber_count AS recommended_subscriber_count,
    s.cumulative_subscriber_count AS seed_cumulative_subscriber_count,
    t.cumulative_subscriber_count AS recommended_cumulative_subscriber_count,
    s.video_count AS seed_video_count,
    t.video_count AS recommended_video_count,
    s.cumulative_video_count AS seed_cumulative_video_count,
    t.cumulative_video_count AS recommended_cumulative_video_count,
    s.comment_count AS seed_comment_count,
    t.comment_count AS recommended_comment_count,
    s.cumulative_comment_count AS seed_cumulative_comment_count,
    t.cumulative_comment_count AS recommended_cumulative_comment_count
FROM recommendation_edges e
LEFT JOIN recommended_pair_overlap o
    USING (recommendation_date, seed_channel_id, recommended_channel_id)
LEFT JOIN rolling_channel_audience sa
    ON sa.creation_date = e.recommendation_date AND sa.channel_id = e.seed_channel_id
LEFT JOIN rolling_channel_audience ta
    ON ta.creation_date = e.recommendation_date AND ta.channel_id = e.recommended_channel_id
LEFT JOIN channel_leaning sl
    ON sl.related_date = e.recommendation_date AND sl.channel_id = e.seed_channel_id
LEFT JOIN channel_leaning tl
    ON tl.related_date = e.recommendation_date AND tl.channel_id = e.recommended_channel_id
LEFT JOIN channel_daily_stats s
    ON s.creation_date = e.recommendation_date AND s.channel_id = e.seed_channel_id
LEFT JOIN channel_daily_stats t
    ON t.creation_date = e.recommendation_date AND t.channel_id = e.recommended_channel_id

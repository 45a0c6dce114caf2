-- uses: previous_counter_values
SELECT
    creation_date,
    channel_id,
    greatest(views - previous_views, 0) AS view_count,
    views AS cumulative_view_count,
    greatest(subscribers - previous_subscribers, 0) AS subscriber_count,
    subscribers AS cumulative_subscriber_count,
    greatest(videos - previous_videos, 0) AS video_count,
    videos AS cumulative_video_count,
    greatest(comments - previous_comments, 0) AS comment_count,
    comments AS cumulative_comment_count
FROM previous_counter_values

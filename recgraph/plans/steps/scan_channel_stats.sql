SELECT
    creation_date,
    id AS channel_id,
    statistics.viewcount AS views,
    statistics.subscribercount AS subscribers,
    statistics.videocount AS videos,
    statistics.commentcount AS comments,
    retrieved_at
FROM channel_stats

SELECT
    creation_date,
    id AS channel_id,
    statistics.viewcount AS views,
    statistics.subscribercount AS subscribers,
    statistics.videocount AS videos,
    statistics.commentcount AS comments
FROM channel_stats
WHERE creation_date IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY creation_date, id
    ORDER BY views DESC NULLS LAST, subscribers DESC NULLS LAST,
        videos DESC NULLS LAST, comments DESC NULLS LAST
) = 1

WITH judged(source, day, usable) AS (
    SELECT 'related_videos', creation_date,
        creation_date IS NOT NULL AND relatedtovideoid <> '' AND id.videoid <> ''
    FROM related_videos
    UNION ALL
    SELECT 'url_shares', creation_date, creation_date IS NOT NULL AND user_id <> '' AND url <> ''
    FROM url_shares
    UNION ALL
    SELECT 'channel_classifications', related_date,
        related_date IS NOT NULL AND related_channel_id <> '' AND graph_channel_id <> ''
            AND relationship <> ''
    FROM channel_classifications
    UNION ALL
    SELECT 'channel_stats', creation_date, creation_date IS NOT NULL AND id <> '' FROM channel_stats
    UNION ALL
    SELECT 'resolved_urls', NULL, url <> '' AND validated_url <> '' FROM resolved_urls
    UNION ALL
    SELECT 'video_snippets', NULL, id <> '' FROM video_snippets
    UNION ALL
    SELECT 'video_categories', NULL, id <> '' FROM video_categories
)
SELECT
    source,
    day,
    count(*) FILTER (usable) AS landed_rows,
    count(*) - landed_rows AS rejected_rows
FROM judged
GROUP BY source, day

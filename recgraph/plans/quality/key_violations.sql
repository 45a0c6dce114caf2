WITH keyed(source, key_date, key_id, key_extra, content) AS (
    SELECT 'related_videos', creation_date, relatedtovideoid, rank::VARCHAR, [id.videoid]
    FROM related_videos
    UNION ALL
    SELECT
        'video_snippets', NULL, id, NULL,
        [snippet.publishedat, snippet.channelid, snippet.categoryid, snippet.title,
            snippet.description]
    FROM video_snippets
    UNION ALL
    SELECT 'resolved_urls', NULL, url, NULL, [validated_url] FROM resolved_urls
    UNION ALL
    SELECT
        'channel_classifications', related_date, related_channel_id, graph_channel_id,
        [relationship]
    FROM channel_classifications
    UNION ALL
    SELECT
        'channel_stats', creation_date, id, NULL,
        [statistics.viewcount, statistics.subscribercount, statistics.videocount,
            statistics.commentcount]::VARCHAR[]
    FROM channel_stats
)
SELECT * EXCLUDE (content), count(*) AS row_count, count(DISTINCT content) AS versions
FROM keyed
GROUP BY ALL
HAVING row_count > 1

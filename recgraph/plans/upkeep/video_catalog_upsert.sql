SELECT
    id AS video_id,
    snippet.publishedat AS published_at,
    snippet.channelid AS channel_id,
    snippet.categoryid AS category_id,
    min(retrieved_at::DATE) OVER (PARTITION BY id) AS first_seen,
    max(retrieved_at::DATE) OVER (PARTITION BY id) AS last_seen
FROM video_snippets
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_at DESC, published_at DESC NULLS LAST, channel_id DESC NULLS LAST,
        category_id DESC NULLS LAST
) = 1

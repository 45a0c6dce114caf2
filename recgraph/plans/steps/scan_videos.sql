SELECT
    id AS video_id,
    snippet.publishedat AS published_at,
    snippet.channelid AS channel_id,
    snippet.categoryid AS category_id,
    snippet.title,
    snippet.description,
    retrieved_at
FROM video_snippets

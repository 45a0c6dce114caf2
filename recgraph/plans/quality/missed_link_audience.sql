-- uses: parsed_addresses, user_channel_shares
WITH wide_links AS (
    SELECT
        validated_url,
        CASE
            WHEN lower(host) IN ('www.video.example', 'm.video.example', 'video.example')
                THEN coalesce(video_id, nullif(regexp_extract(path, '^/embed/([^/]+)$', 1), ''))
            WHEN lower(host) = 'vid.example' THEN nullif(regexp_extract(path, '^/([^/]+)$', 1), '')
        END AS id
    FROM parsed_addresses
),
wide AS (
    SELECT snippet.channelid AS channel_id, count(DISTINCT user_id) AS wide_users
    FROM url_shares
    JOIN resolved_urls USING (url)
    JOIN wide_links USING (validated_url)
    JOIN video_snippets USING (id)
    WHERE creation_date BETWEEN DATE '2019-08-22' AND DATE '2020-02-20'
        AND user_id IS NOT NULL
        AND channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    channel_id,
    count(DISTINCT user_id) AS strict_users,
    wide_users,
    wide_users - strict_users AS missed_users
FROM wide
LEFT JOIN user_channel_shares USING (channel_id)
GROUP BY channel_id, wide_users

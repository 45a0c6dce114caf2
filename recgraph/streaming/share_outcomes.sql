SELECT
    s.user_id,
    s.url,
    s.retrieved_at AS shared_at,
    r.url IS NOT NULL AS resolved,
    r.validated_url,
    if(resolved, greatest(date_sub('second', s.retrieved_at, r.retrieved_at), 0), NULL)
        AS wait_seconds
FROM url_shares s
LEFT JOIN resolved_urls r
    ON r.url = s.url
    AND r.validated_url <> ''
    AND r.retrieved_at <= s.retrieved_at + INTERVAL 24 HOUR
WHERE s.user_id IS NOT NULL AND s.url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.user_id, s.url, s.retrieved_at ORDER BY r.retrieved_at, r.validated_url
) = 1

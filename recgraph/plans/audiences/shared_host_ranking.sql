-- uses: link_host_and_video
WITH weekly AS (
    SELECT
        date_trunc('week', creation_date)::DATE AS week,
        lower(l.host) AS host,
        count(DISTINCT user_id) AS users,
        count(DISTINCT url) AS links
    FROM url_shares
    JOIN resolved_urls USING (url)
    JOIN link_host_and_video l USING (validated_url)
    WHERE user_id IS NOT NULL AND creation_date IS NOT NULL AND l.host IS NOT NULL
    GROUP BY ALL
)
SELECT
    week,
    row_number() OVER (PARTITION BY week ORDER BY users DESC, host) AS position,
    host,
    users,
    links
FROM weekly
QUALIFY position <= 20

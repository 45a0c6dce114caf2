-- uses: link_host_and_video
WITH followed AS (
    SELECT
        creation_date,
        (user_id, url) AS share,
        validated_url,
        l.on_site AS is_on_site,
        is_on_site AND l.video_id <> '' AS names_video,
        v.id,
        v.snippet.channelid AS channel_id
    FROM url_shares
    LEFT JOIN resolved_urls USING (url)
    LEFT JOIN link_host_and_video l USING (validated_url)
    LEFT JOIN video_snippets v ON v.id = l.video_id
    WHERE creation_date BETWEEN DATE '2019-08-22' AND DATE '2020-02-20'
)
SELECT
    creation_date,
    count(DISTINCT share) AS shares,
    count(DISTINCT share) FILTER (validated_url <> '') AS resolved,
    count(DISTINCT share) FILTER (is_on_site) AS on_site,
    count(DISTINCT share) FILTER (names_video) AS with_video_id,
    count(DISTINCT share) FILTER (names_video AND id IS NOT NULL) AS known_video,
    count(DISTINCT share) FILTER (names_video AND channel_id IS NOT NULL) AS with_channel
FROM followed
GROUP BY ALL

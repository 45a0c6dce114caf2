-- uses: link_host_and_video
WITH runs(run, last_day, seen_until) AS (
    VALUES (1::BIGINT, DATE '2020-02-20', DATE '2020-02-20'),
           (2, DATE '2020-02-21', DATE '2020-02-21'),
           (3, DATE '2020-03-05', DATE 'infinity')
),
days AS (SELECT DATE '2019-10-20' + step::INTEGER AS day FROM range(138) steps(step)),
counts AS (
    SELECT run, day, v.snippet.channelid AS channel_id, count(DISTINCT user_id) AS users
    FROM url_shares s
    JOIN resolved_urls USING (url)
    JOIN link_host_and_video l USING (validated_url)
    JOIN video_snippets v ON v.id = l.video_id
    JOIN days ON s.creation_date BETWEEN day - 59 AND day
    JOIN runs ON day <= last_day AND s.retrieved_at::DATE <= seen_until
    WHERE l.on_site AND user_id IS NOT NULL AND channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    day AS creation_date,
    channel_id,
    max(users) AS user_count,
    min(run) AS added_in_run,
    first(run ORDER BY users DESC, run) AS changed_in_run
FROM counts
GROUP BY ALL

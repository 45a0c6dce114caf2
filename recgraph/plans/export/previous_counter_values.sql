-- uses: kept_snapshots
SELECT
    s.creation_date,
    s.channel_id,
    p.creation_date AS previous_date,
    s.views,
    if(previous_date IS NULL, s.views, p.views) AS previous_views,
    s.subscribers,
    if(previous_date IS NULL, s.subscribers, p.subscribers) AS previous_subscribers,
    s.videos,
    if(previous_date IS NULL, s.videos, p.videos) AS previous_videos,
    s.comments,
    if(previous_date IS NULL, s.comments, p.comments) AS previous_comments
FROM kept_snapshots s
ASOF LEFT JOIN kept_snapshots p ON s.channel_id = p.channel_id AND s.creation_date > p.creation_date

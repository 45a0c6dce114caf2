-- Every crawled recommendation of the study with every combination of its videos' metadata.
-- uses: video_versions
SELECT
    r.creation_date AS recommendation_date,
    s.video_id AS seed_video_id,
    s.published_at AS seed_published_at,
    s.channel_id AS seed_channel_id,
    s.category AS category_seed,
    t.video_id AS recommended_video_id,
    t.published_at AS recommended_published_at,
    t.channel_id AS recommended_channel_id,
    t.category AS category_recommended,
    r.rank
FROM related_videos r
JOIN video_versions s ON s.video_id = r.relatedtovideoid
JOIN video_versions t ON t.video_id = r.id.videoid
WHERE r.creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'

SELECT
    creation_date AS recommendation_date,
    relatedtovideoid AS seed_video_id,
    id.videoid AS recommended_video_id,
    rank
FROM related_videos
WHERE creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'

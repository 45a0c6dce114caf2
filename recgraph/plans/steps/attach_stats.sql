-- uses: recommendation_dataset
SELECT recommendation_date, seed_video_id, rank, COLUMNS('_(view|subscriber|video|comment)_count')
FROM recommendation_dataset

-- uses: recommendation_dataset
SELECT recommendation_date, seed_video_id, rank, COLUMNS('(seed|recommended)_user_count')
FROM recommendation_dataset

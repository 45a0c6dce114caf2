-- uses: recommendation_dataset
SELECT recommendation_date, seed_video_id, rank, COLUMNS('_political_leaning')
FROM recommendation_dataset

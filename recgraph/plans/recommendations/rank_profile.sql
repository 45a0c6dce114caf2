-- uses: recommendation_dataset
SELECT
    rank,
    count(*) AS recommendations,
    count(*) FILTER (seed_channel_id = recommended_channel_id) AS same_channel,
    count(*) FILTER (category_seed = category_recommended) AS same_category,
    count(seed_political_leaning || recommended_political_leaning) AS both_labelled,
    count(*) FILTER (seed_political_leaning <> recommended_political_leaning) AS cross_leaning,
    avg(coalesce(common_user_count, 0)) AS mean_common_users,
    median(recommended_cumulative_subscriber_count) AS median_subscribers
FROM recommendation_dataset
GROUP BY rank

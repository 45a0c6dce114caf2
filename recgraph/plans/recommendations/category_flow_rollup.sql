-- uses: recommendation_edges
SELECT
    level,
    if(level <> 'total', date_trunc('month', recommendation_date)::DATE, NULL) AS month,
    if(level IN ('pair', 'seed'), e.category_seed, NULL) AS category_seed,
    if(level = 'pair', e.category_recommended, NULL) AS category_recommended,
    count(*) AS recommendations,
    count(DISTINCT recommended_video_id) AS videos,
    count(DISTINCT recommended_channel_id) AS channels
FROM (SELECT *, unnest(['pair', 'seed', 'month', 'total']) AS level FROM recommendation_edges) e
GROUP BY ALL

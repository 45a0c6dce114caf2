-- uses: edge_candidates, recommendation_edges, channel_daily_stats
WITH rows_per_key AS (
    SELECT 'recommendation' AS table_name, 'raw' AS stage, count(*) AS n
    FROM edge_candidates
    GROUP BY recommendation_date, seed_video_id, rank
    UNION ALL
    SELECT 'recommendation', 'clean', count(*)
    FROM recommendation_edges
    GROUP BY recommendation_date, seed_video_id, rank
    UNION ALL
    SELECT 'channel_stats', 'raw', count(*)
    FROM channel_stats
    WHERE creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'
    GROUP BY creation_date, id
    UNION ALL
    SELECT 'channel_stats', 'clean', count(*)
    FROM channel_daily_stats
    GROUP BY creation_date, channel_id
    UNION ALL
    VALUES ('recommendation', 'raw', 0), ('recommendation', 'clean', 0),
        ('channel_stats', 'raw', 0), ('channel_stats', 'clean', 0)
)
SELECT
    table_name,
    stage,
    sum(n)::BIGINT AS offered_rows,
    count(*) FILTER (n > 1) AS repeated_keys,
    repeated_keys = 0 AS published,
    if(published, offered_rows, 0) AS stored_rows
FROM rows_per_key
GROUP BY table_name, stage

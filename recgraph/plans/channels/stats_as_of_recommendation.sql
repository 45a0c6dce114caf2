-- uses: recommendation_edges, kept_snapshots
SELECT
    recommendation_date,
    seed_video_id,
    rank,
    recommended_channel_id,
    creation_date AS snapshot_date,
    recommendation_date - creation_date AS age_days,
    views AS cumulative_view_count,
    subscribers AS cumulative_subscriber_count
FROM recommendation_edges
ASOF LEFT JOIN kept_snapshots
    ON recommended_channel_id = channel_id AND recommendation_date >= creation_date

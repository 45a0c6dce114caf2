-- uses: study_days, rolling_channel_overlap
SELECT
    day AS creation_date,
    count(channel_1) AS pair_rows,
    count(*) FILTER (channel_1 = channel_2) AS channels,
    coalesce(sum(common_users_count), 0)::BIGINT AS count_sum,
    coalesce(max(common_users_count) FILTER (channel_1 <> channel_2), 0) AS largest_overlap
FROM study_days
LEFT JOIN rolling_channel_overlap o ON o.creation_date = day
GROUP BY day

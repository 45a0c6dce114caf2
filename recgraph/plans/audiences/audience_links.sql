-- Every ordered pair of different channels with common users in the final window.
-- uses: window_channel_overlap
SELECT
    p.channel_1,
    p.channel_2,
    one.common_users_count AS users_1,
    other.common_users_count AS users_2,
    p.common_users_count AS common_users,
    common_users / (users_1 + users_2 - common_users) AS jaccard
FROM window_channel_overlap p
JOIN window_channel_overlap one ON one.channel_1 = p.channel_1 AND one.channel_2 = p.channel_1
JOIN window_channel_overlap other ON other.channel_1 = p.channel_2 AND other.channel_2 = p.channel_2
WHERE p.channel_1 <> p.channel_2

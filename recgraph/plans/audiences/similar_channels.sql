-- uses: audience_links
SELECT
    channel_1 AS channel_id,
    row_number() OVER (
        PARTITION BY channel_1 ORDER BY jaccard DESC, common_users DESC, channel_2
    ) AS position,
    channel_2 AS neighbour_id,
    common_users,
    jaccard
FROM audience_links
QUALIFY position <= 10

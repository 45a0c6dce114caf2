WITH posts AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS posts
    FROM (SELECT DISTINCT user_id, url, creation_date FROM url_shares)
    WHERE user_id IS NOT NULL AND url IS NOT NULL AND creation_date IS NOT NULL
    QUALIFY posts >= 10
),
pairs AS (
    SELECT
        one.user_id AS user_1,
        other.user_id AS user_2,
        one.posts AS posts_1,
        other.posts AS posts_2,
        count(*) AS common_posts
    FROM posts one
    JOIN posts other USING (url, creation_date)
    WHERE one.user_id < other.user_id
    GROUP BY ALL
)
SELECT *, common_posts / (posts_1 + posts_2 - common_posts) AS jaccard
FROM pairs
WHERE 10 * common_posts >= 7 * (posts_1 + posts_2 - common_posts)

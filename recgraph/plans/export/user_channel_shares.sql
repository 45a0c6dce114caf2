-- uses: channel_share_history
SELECT *
FROM channel_share_history
WHERE creation_date BETWEEN DATE '2019-08-22' AND DATE '2020-02-20'

-- uses: rolling_channel_overlap
SELECT * FROM rolling_channel_overlap WHERE creation_date = DATE '2020-02-20'

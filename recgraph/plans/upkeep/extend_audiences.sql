-- uses: rolling_channel_audience
-- The table after a first run.
SELECT *, 1::BIGINT AS added_in_run, 1::BIGINT AS changed_in_run
FROM rolling_channel_audience

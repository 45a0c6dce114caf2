-- uses: channel_leaning
SELECT channel_id, arg_max(political_leaning, related_date) AS leaning
FROM channel_leaning
GROUP BY ALL

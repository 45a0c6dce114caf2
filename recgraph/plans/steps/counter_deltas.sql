-- uses: gain_history
SELECT * FROM gain_history

-- uses: gain_history
SELECT * FROM gain_history WHERE creation_date BETWEEN DATE '2019-10-20' AND DATE '2020-02-20'

-- uses: rep_scorecard
SELECT CAST(row_number() OVER (ORDER BY orders / calls DESC, rep_id, segment) AS INTEGER) AS place,
       segment, rep_id, rep, calls, orders, orders_per_100_calls, confidence
FROM rep_scorecard
WHERE calls >= 200 AND confidence IN ('Medium', 'High')
QUALIFY place <= 20

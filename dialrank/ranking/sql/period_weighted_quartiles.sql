-- uses: rep_totals
WITH positions AS (
    SELECT segment, rep_id,
           (sum(calls) OVER (PARTITION BY segment ORDER BY orders / calls, orders, rep_id) - calls / 2)
               / sum(calls) OVER (PARTITION BY segment) AS volume_position
    FROM rep_totals
    WHERE calls > 0
)
SELECT segment, rep_id, calls, orders, volume_position,
       CAST(coalesce(ceil(4 * volume_position), -1) AS INTEGER) AS quartile
FROM rep_totals
LEFT JOIN positions USING (segment, rep_id)

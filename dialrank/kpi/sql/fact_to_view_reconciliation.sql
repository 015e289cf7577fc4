WITH facts AS (
    SELECT *, 'fact_calls' AS table_name, true AS qualifies, call_counter AS quantity FROM fact_calls
    UNION ALL BY NAME
    SELECT *, 'fact_leads' AS table_name, action_id = 3 AND lead_type = 'Quality' AS qualifies,
           lead_counter AS quantity
    FROM fact_leads LEFT JOIN dim_lead_status USING (status_id)
    UNION ALL BY NAME
    SELECT *, 'fact_orders' AS table_name, order_type = 'New' AS qualifies, order_counter AS quantity
    FROM fact_orders LEFT JOIN dim_order_type USING (order_type_id)
    UNION ALL BY NAME
    SELECT *, 'fact_acquisitions' AS table_name, order_type = 'New' AS qualifies,
           student_counter AS quantity
    FROM fact_acquisitions LEFT JOIN dim_order_type ON order_type_id = first_order_type_id
    UNION ALL BY NAME
    SELECT *, 'fact_upsales' AS table_name, order_type = 'New' AS qualifies, upsales AS quantity
    FROM fact_upsales LEFT JOIN dim_order_type USING (order_type_id)
), judged AS (
    SELECT table_name, quantity,
           CASE
               WHEN (day BETWEEN DATE '2024-01-01' AND DATE '2024-06-25') IS NOT TRUE
                   THEN 'out_of_range'
               WHEN (semester_key IN (SELECT semester_key FROM dim_semester)) IS NOT TRUE
                   THEN 'unknown_semester'
               WHEN qualifies IS NOT TRUE THEN 'not_qualifying'
               WHEN (language_id IN (SELECT language_id FROM dim_language)) IS NOT TRUE
                   THEN 'unknown_language'
               WHEN (rep_id IN (SELECT rep_id FROM dim_rep)) IS NOT TRUE THEN 'unknown_rep'
               WHEN NOT EXISTS (
                   SELECT 1 FROM roster
                   WHERE roster.rep_id = dated.rep_id
                     AND roster.snapshot_date = dated.day - CAST(dayofweek(dated.day) AS INTEGER)
               ) THEN 'off_roster'
               ELSE 'kept'
           END AS outcome
    FROM (SELECT *, CAST(activity_ts AS DATE) AS day FROM facts) AS dated
)
SELECT table_name, outcome,
       count(*) AS n_rows,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(18, 2)) AS amount,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM judged
GROUP BY table_name, outcome

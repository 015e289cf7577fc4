-- The counts of the Sundays that have closed, and of the rows that were set aside.
-- uses: on_time_window_counts
WITH timed AS (
    SELECT kind, CAST(activity_ts AS DATE) AS activity_date,
           CASE WHEN activity_ts IS NULL THEN 'undated'
                WHEN activity_ts > loaded_at THEN 'future'
                WHEN activity_ts < loaded_at - INTERVAL 336 HOUR THEN 'late' END AS status
    FROM (
        SELECT 'call' AS kind, activity_ts, loaded_at FROM fact_calls
        UNION ALL
        SELECT 'lead', activity_ts, loaded_at FROM fact_leads
        UNION ALL
        SELECT 'order', activity_ts, loaded_at FROM fact_orders
    )
)
SELECT 'closed' AS status, *
FROM on_time_window_counts
WHERE snapshot_date + 15 <= (SELECT max(activity_date) FROM timed WHERE status IS NULL)
UNION ALL BY NAME
SELECT status,
       count(*) FILTER (kind = 'call') AS n_calls,
       count(*) FILTER (kind = 'lead') AS n_contacted,
       count(*) FILTER (kind = 'order') AS n_reg
FROM (SELECT unnest(['undated', 'future', 'late']) AS status)
LEFT JOIN timed USING (status)
GROUP BY status

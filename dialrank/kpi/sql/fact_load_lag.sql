WITH facts(table_name, activity_ts, loaded_at) AS (
    SELECT 'fact_calls', activity_ts, loaded_at FROM fact_calls
    UNION ALL SELECT 'fact_leads', activity_ts, loaded_at FROM fact_leads
    UNION ALL SELECT 'fact_orders', activity_ts, loaded_at FROM fact_orders
    UNION ALL SELECT 'fact_acquisitions', activity_ts, loaded_at FROM fact_acquisitions
    UNION ALL SELECT 'fact_upsales', activity_ts, loaded_at FROM fact_upsales
), dated AS (
    SELECT *,
           CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS week,
           CAST(loaded_at AS DATE) - CAST(dayofweek(loaded_at) AS INTEGER) AS load_week
    FROM facts
), judged AS (
    SELECT table_name, load_week,
           CASE WHEN week IS NULL OR load_week IS NULL THEN 'no_date'
                WHEN activity_ts > loaded_at OR load_week - week > 7 * 520 THEN 'impossible_date'
                WHEN max(load_week) OVER (PARTITION BY table_name) - week >= 7 * 16 THEN 'settled'
                ELSE 'unsettled' END AS status,
           if(status LIKE '%settled', week, NULL) AS true_week
    FROM dated
), lags AS (
    SELECT table_name, status,
           CAST((load_week - true_week) // 7 AS INTEGER) AS lag_weeks,
           count(*) AS n_rows,
           min(true_week) AS first_week,
           max(true_week) AS last_week
    FROM judged
    GROUP BY ALL
)
SELECT *,
       CASE WHEN status = 'settled'
           THEN 100 * sum(n_rows) OVER (alike ORDER BY lag_weeks) / sum(n_rows) OVER alike
       END AS loaded_share
FROM lags
WINDOW alike AS (PARTITION BY table_name, status)

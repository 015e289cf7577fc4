WITH facts AS (
    SELECT *, 'fact_calls' AS table_name, CAST(t AS VARCHAR) AS whole_row, true AS known_kind
    FROM fact_calls AS t
    UNION ALL BY NAME
    SELECT *, 'fact_leads' AS table_name, CAST(t AS VARCHAR) AS whole_row,
           if(status_id IS NULL, NULL, status_id IN (SELECT status_id FROM dim_lead_status))
               AS known_kind
    FROM fact_leads AS t
    UNION ALL BY NAME
    SELECT *,
           if(order_type_id IS NULL, NULL, order_type_id IN (SELECT order_type_id FROM dim_order_type))
               AS known_kind
    FROM (
        SELECT *, 'fact_orders' AS table_name, CAST(t AS VARCHAR) AS whole_row FROM fact_orders AS t
        UNION ALL BY NAME
        SELECT *, 'fact_upsales' AS table_name, CAST(t AS VARCHAR) AS whole_row FROM fact_upsales AS t
        UNION ALL BY NAME
        SELECT *, 'fact_acquisitions' AS table_name, CAST(t AS VARCHAR) AS whole_row,
               first_order_type_id AS order_type_id
        FROM fact_acquisitions AS t
    )
), judged(table_name, whole_row, day, lacks_key, resolves) AS (
    SELECT table_name, whole_row, CAST(activity_ts AS DATE),
           activity_ts IS NULL OR semester_key IS NULL OR language_id IS NULL OR rep_id IS NULL
               OR known_kind IS NULL,
           known_kind
               AND semester_key IN (SELECT semester_key FROM dim_semester)
               AND language_id IN (SELECT language_id FROM dim_language)
               AND rep_id IN (SELECT rep_id FROM dim_rep)
    FROM facts
    UNION ALL
    SELECT 'roster', CAST(t AS VARCHAR), snapshot_date, rep_id IS NULL OR snapshot_date IS NULL,
           dayofweek(snapshot_date) = 0 AND rep_id IN (SELECT rep_id FROM dim_rep)
    FROM roster AS t
    UNION ALL
    SELECT 'dim_semester', CAST(t AS VARCHAR), NULL, semester_key IS NULL, true
    FROM dim_semester AS t
    UNION ALL
    SELECT 'dim_lead_status', CAST(t AS VARCHAR), NULL, status_id IS NULL, true
    FROM dim_lead_status AS t
    UNION ALL
    SELECT 'dim_order_type', CAST(t AS VARCHAR), NULL, order_type_id IS NULL, true
    FROM dim_order_type AS t
    UNION ALL
    SELECT 'dim_language', CAST(t AS VARCHAR), NULL, language_id IS NULL, true
    FROM dim_language AS t
    UNION ALL
    SELECT 'dim_rep', CAST(t AS VARCHAR), NULL, rep_id IS NULL, true
    FROM dim_rep AS t
), inputs AS (
    SELECT unnest([
        'fact_calls', 'fact_leads', 'fact_orders', 'fact_acquisitions', 'fact_upsales',
        'dim_semester', 'dim_lead_status', 'dim_order_type', 'dim_language', 'dim_rep', 'roster'
    ]) AS table_name
)
SELECT table_name,
       count(whole_row) AS n_rows,
       count(whole_row) - count(DISTINCT whole_row) AS n_repeats,
       count(*) FILTER (lacks_key) AS n_null_key,
       count(*) FILTER (NOT lacks_key AND NOT resolves) AS n_orphan,
       count(*) FILTER (NOT lacks_key AND resolves) AS n_valid,
       min(day) FILTER (NOT lacks_key AND resolves) AS first_day,
       max(day) FILTER (NOT lacks_key AND resolves) AS last_day
FROM inputs
LEFT JOIN judged USING (table_name)
GROUP BY table_name

-- uses: rank_history
WITH facts (table_name, activity_ts, rep_id, language_id, amount) AS (
    SELECT 'fact_calls', activity_ts, rep_id, language_id, call_counter FROM fact_calls
    UNION ALL
    SELECT 'fact_leads', activity_ts, rep_id, language_id, lead_counter FROM fact_leads
    UNION ALL
    SELECT 'fact_orders', activity_ts, rep_id, language_id, order_counter FROM fact_orders
    UNION ALL
    SELECT 'fact_acquisitions', activity_ts, rep_id, language_id, student_counter FROM fact_acquisitions
    UNION ALL
    SELECT 'fact_upsales', activity_ts, rep_id, language_id, upsales FROM fact_upsales
), dated AS (
    SELECT *, CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS week_start
    FROM facts
), rostered AS (
    SELECT DISTINCT rep_id, snapshot_date AS week_start, true AS is_rostered FROM roster
), ranked AS (
    SELECT DISTINCT rep_id, snapshot_date AS week_start, language_id, true AS is_ranked
    FROM rank_history
    WHERE rank_calls BETWEEN 1 AND 4
)
SELECT table_name, week_start,
       count(*) AS n_rows,
       count(DISTINCT rep_id) AS n_reps,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount,
       count(is_rostered) AS n_rostered,
       count(is_ranked) AS n_ranked
FROM dated
LEFT JOIN rostered USING (rep_id, week_start)
LEFT JOIN ranked USING (rep_id, week_start, language_id)
GROUP BY table_name, week_start

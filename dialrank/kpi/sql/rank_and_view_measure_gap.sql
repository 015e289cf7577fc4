-- uses: course_segments
WITH facts(measure_name, day, semester_key, in_rank, in_view, counter) AS (
    SELECT 'calls', CAST(activity_ts AS DATE), semester_key, true, true, call_counter
    FROM fact_calls
    UNION ALL
    SELECT 'contacted', CAST(activity_ts AS DATE), semester_key,
           (action_id = 3 AND is_quality_lead = 'Quality Lead') IS TRUE,
           (action_id = 3 AND lead_type = 'Quality') IS TRUE, lead_counter
    FROM fact_leads LEFT JOIN dim_lead_status USING (status_id)
    UNION ALL
    SELECT 'orders', CAST(activity_ts AS DATE), semester_key,
           true, (order_type = 'New') IS TRUE, order_counter
    FROM fact_orders LEFT JOIN dim_order_type USING (order_type_id)
), weekly AS (
    SELECT day - CAST(dayofweek(day) AS INTEGER) AS rank_date, segment_key, measure_name,
           count(*) FILTER (in_rank) AS rank_count,
           CAST(coalesce(sum(counter) FILTER (in_view), 0) AS BIGINT) AS view_sum,
           count(*) FILTER (in_rank AND NOT in_view) AS n_rank_only,
           count(*) FILTER (in_view AND NOT in_rank) AS n_view_only
    FROM facts
    JOIN course_segments USING (semester_key)
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-06-25'
    GROUP BY ALL
)
SELECT *, view_sum - rank_count AS difference FROM weekly

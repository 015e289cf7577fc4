-- The fact rows that the daily totals add up, under the names of their measures.
-- uses: course_segments
SELECT CAST(activity_ts AS DATE) AS activity_date,
       activity_date - CAST(dayofweek(activity_date) AS INTEGER) AS rank_date,
       segment_key, language_id, rep_id, loaded_at,
       coalesce(lead_counter, 0) AS contacted,
       coalesce(student_counter, 0) AS acquisitions,
       coalesce(order_counter, 0) AS orders,
       coalesce(actual_revenue, 0) AS actual_revenue,
       coalesce(stat_revenue, 0) AS stat_revenue,
       coalesce(upsales, 0) AS upsales,
       coalesce(call_counter, 0) AS calls,
       call_id, order_id
FROM (
    SELECT * FROM fact_calls
    UNION ALL BY NAME
    SELECT * FROM fact_leads JOIN dim_lead_status USING (status_id)
    WHERE action_id = 3 AND lead_type = 'Quality'
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT * FROM fact_orders
        UNION ALL BY NAME
        SELECT *, first_order_type_id AS order_type_id FROM fact_acquisitions
        UNION ALL BY NAME
        SELECT * FROM fact_upsales
    )
    JOIN dim_order_type USING (order_type_id)
    WHERE order_type = 'New'
)
JOIN course_segments USING (semester_key)
WHERE activity_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-25'

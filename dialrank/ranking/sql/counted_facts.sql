-- The fact rows that ranks count, with their course's category.
-- uses: course_segments
SELECT kind, CAST(activity_ts AS DATE) AS activity_date, semester_key, category, segment_key,
       language_id, rep_id, stat_revenue
FROM (
    SELECT 'call' AS kind, * FROM fact_calls
    UNION ALL BY NAME
    SELECT 'order' AS kind, * FROM fact_orders
    UNION ALL BY NAME
    SELECT 'contact' AS kind, * FROM fact_leads JOIN dim_lead_status USING (status_id)
    WHERE action_id = 3 AND is_quality_lead = 'Quality Lead'
)
JOIN course_segments USING (semester_key)

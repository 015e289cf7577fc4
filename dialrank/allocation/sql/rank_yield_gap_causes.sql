-- uses: course_segments, segment_ranks
WITH facts AS (
    SELECT * FROM fact_leads JOIN dim_lead_status USING (status_id)
    WHERE action_id = 3 AND lead_type = 'Quality'
    UNION ALL BY NAME
    SELECT * FROM fact_orders JOIN dim_order_type USING (order_type_id)
    WHERE order_type = 'New'
), courses AS (
    SELECT segment_key, rank_calls, semester_key,
           coalesce(sum(lead_counter), 0) AS contacted,
           coalesce(sum(order_counter), 0) AS orders,
           coalesce(sum(stat_revenue), 0) AS revenue
    FROM (
        SELECT *, CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS snapshot_date
        FROM facts
        WHERE CAST(activity_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-25'
    )
    JOIN course_segments USING (semester_key)
    JOIN dim_language USING (language_id)
    JOIN segment_ranks USING (snapshot_date, rep_id, segment_key, language_id)
    WHERE rank_calls BETWEEN 1 AND 4
    GROUP BY ALL
), prices AS (
    SELECT semester_key, coalesce(sum(revenue) / nullif(sum(orders), 0), 0) AS usual_price
    FROM courses
    GROUP BY semester_key
), cells AS (
    SELECT segment_key, rank_calls,
           CAST(sum(contacted) AS BIGINT) AS contacted,
           CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
           sum(orders * usual_price) AS usual_revenue
    FROM courses
    JOIN prices USING (semester_key)
    GROUP BY ALL
)
SELECT *,
       revenue / nullif(contacted, 0)
           / nullif(sum(revenue) OVER ranks / nullif(sum(contacted) OVER ranks, 0), 0) AS yield_index,
       orders / nullif(contacted, 0)
           / nullif(sum(orders) OVER ranks / nullif(sum(contacted) OVER ranks, 0), 0) AS closing_index,
       usual_revenue / nullif(orders, 0)
           / nullif(sum(revenue) OVER ranks / nullif(sum(orders) OVER ranks, 0), 0) AS mix_index,
       revenue / nullif(usual_revenue, 0) AS price_index
FROM cells
WINDOW ranks AS (PARTITION BY segment_key)

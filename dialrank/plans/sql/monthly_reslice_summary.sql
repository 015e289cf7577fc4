-- uses: selected_monthly_records
WITH placed AS (
    SELECT *, 'totals' AS section, NULL AS segment, NULL AS rank_label
    FROM (SELECT 1) LEFT JOIN selected_monthly_records ON true
    UNION ALL BY NAME
    SELECT *, 'segments' AS section, s AS segment FROM selected_monthly_records
    UNION ALL BY NAME
    SELECT *, 'seg_rank_calls' AS section, s AS segment, rc AS rank_label
    FROM selected_monthly_records WHERE is_ranked
    UNION ALL BY NAME
    SELECT *, 'seg_rank_contacted' AS section, s AS segment, ro AS rank_label
    FROM selected_monthly_records WHERE ro IN ('R1', 'R2', 'R3', 'R4')
), cells AS (
    SELECT section, segment, rank_label,
           CAST(coalesce(sum(c), 0) AS BIGINT) AS calls,
           CAST(coalesce(sum(ct), 0) AS BIGINT) AS contacted,
           CAST(coalesce(sum(o), 0) AS BIGINT) AS orders,
           CAST(coalesce(sum(a), 0) AS BIGINT) AS acquisitions,
           CAST(coalesce(sum(v), 0) AS DECIMAL(18, 2)) AS revenue,
           CAST(coalesce(sum(u), 0) AS DECIMAL(18, 2)) AS upsales,
           count(DISTINCT r) AS n_reps
    FROM placed
    GROUP BY ALL
)
SELECT *,
       100 * calls / nullif(sum(calls) OVER whole, 0) AS call_share,
       100 * contacted / nullif(sum(contacted) OVER whole, 0) AS contact_share,
       100 * orders / nullif(sum(orders) OVER whole, 0) AS order_share,
       100 * revenue / nullif(sum(revenue) OVER whole, 0) AS revenue_share,
       100 * acquisitions / nullif(sum(acquisitions) OVER whole, 0) AS acq_share,
       revenue / nullif(calls, 0) AS revenue_per_call,
       revenue / nullif(contacted, 0) AS revenue_per_contact,
       100 * orders / nullif(calls, 0) AS orders_per_100_calls,
       100 * orders / nullif(contacted, 0) AS orders_per_100_contacts,
       100 * acquisitions / nullif(calls, 0) AS acq_per_100_calls,
       100 * acquisitions / nullif(contacted, 0) AS acq_per_100_contacts
FROM cells
WINDOW whole AS (PARTITION BY section, if(section = 'segments', NULL, segment))

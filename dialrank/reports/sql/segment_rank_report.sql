-- uses: report_rows
WITH cells AS (
    SELECT basis, segment, rank_label,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(contacted) AS BIGINT) AS contacted,
           CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(acquisitions) AS BIGINT) AS acquisitions,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(upsales) AS DECIMAL(18, 2)) AS upsales,
           count(DISTINCT rep_id) AS n_reps
    FROM (
        SELECT *, 'calls' AS basis, call_label AS rank_label FROM report_rows
        UNION ALL
        SELECT *, 'contacted', contact_label FROM report_rows
    )
    WHERE rank_label IN ('R1', 'R2', 'R3', 'R4')
    GROUP BY ALL
)
SELECT *,
       100 * calls / nullif(sum(calls) OVER ranks, 0) AS call_share,
       100 * contacted / nullif(sum(contacted) OVER ranks, 0) AS contact_share,
       100 * orders / nullif(sum(orders) OVER ranks, 0) AS order_share,
       100 * revenue / nullif(sum(revenue) OVER ranks, 0) AS revenue_share,
       100 * acquisitions / nullif(sum(acquisitions) OVER ranks, 0) AS acq_share,
       revenue / nullif(calls, 0) AS revenue_per_call,
       revenue / nullif(contacted, 0) AS revenue_per_contact,
       100 * orders / nullif(calls, 0) AS orders_per_100_calls,
       100 * orders / nullif(contacted, 0) AS orders_per_100_contacts,
       100 * acquisitions / nullif(calls, 0) AS acq_per_100_calls,
       100 * acquisitions / nullif(contacted, 0) AS acq_per_100_contacts
FROM cells
WINDOW ranks AS (PARTITION BY basis, segment)

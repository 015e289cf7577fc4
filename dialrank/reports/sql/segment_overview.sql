-- uses: report_rows
WITH segments AS (
    SELECT segment,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(contacted) AS BIGINT) AS contacted,
           CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(acquisitions) AS BIGINT) AS acquisitions,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(upsales) AS DECIMAL(18, 2)) AS upsales,
           count(DISTINCT rep_id) AS n_reps
    FROM report_rows
    GROUP BY segment
)
SELECT *,
       100 * calls / nullif(sum(calls) OVER (), 0) AS call_share,
       100 * contacted / nullif(sum(contacted) OVER (), 0) AS contact_share,
       100 * orders / nullif(sum(orders) OVER (), 0) AS order_share,
       100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       CASE WHEN calls >= 1000 AND contacted >= 100 THEN 'High'
            WHEN calls >= 200 AND contacted >= 30 THEN 'Medium'
            ELSE 'Low' END AS confidence
FROM segments

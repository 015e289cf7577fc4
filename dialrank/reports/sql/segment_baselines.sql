-- uses: report_rows
WITH segments AS (
    SELECT segment,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(if(rank_calls BETWEEN 1 AND 4, calls, 0)) AS BIGINT) AS ranked_calls,
           CAST(sum(if(rank_calls BETWEEN 1 AND 4, orders, 0)) AS BIGINT) AS ranked_orders,
           CAST(sum(if(rank_calls BETWEEN 1 AND 4, revenue, 0)) AS DECIMAL(18, 2)) AS ranked_revenue
    FROM report_rows
    GROUP BY segment
)
SELECT *,
       100 * ranked_calls / nullif(calls, 0) AS ranked_call_share,
       ranked_revenue / nullif(ranked_calls, 0) AS baseline_revenue_per_call,
       100 * ranked_orders / nullif(ranked_calls, 0) AS baseline_orders_per_100_calls
FROM segments

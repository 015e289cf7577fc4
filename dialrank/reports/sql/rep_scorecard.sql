-- uses: report_rows, rep_totals
WITH baselines AS (
    SELECT segment,
           sum(revenue) / nullif(sum(calls), 0) AS baseline_revenue_per_call,
           100 * sum(orders) / nullif(sum(calls), 0) AS baseline_orders_per_100_calls
    FROM report_rows
    WHERE rank_calls BETWEEN 1 AND 4
    GROUP BY segment
)
SELECT rep_totals.*,
       revenue / nullif(calls, 0) AS revenue_per_call,
       revenue / nullif(contacted, 0) AS revenue_per_contact,
       100 * orders / nullif(calls, 0) AS orders_per_100_calls,
       100 * orders / nullif(contacted, 0) AS orders_per_100_contacts,
       100 * acquisitions / nullif(calls, 0) AS acq_per_100_calls,
       CASE WHEN calls >= 1000 AND contacted >= 100 THEN 'High'
            WHEN calls >= 200 AND contacted >= 30 THEN 'Medium'
            ELSE 'Low' END AS confidence,
       baseline_revenue_per_call,
       baseline_orders_per_100_calls,
       100 * (revenue_per_call / nullif(baseline_revenue_per_call, 0) - 1) AS revenue_lift,
       100 * (orders_per_100_calls / nullif(baseline_orders_per_100_calls, 0) - 1) AS order_lift
FROM rep_totals
LEFT JOIN baselines USING (segment)

-- uses: selected_monthly_records
WITH reps AS (
    SELECT s AS segment, r AS rep,
           CAST(sum(c) AS BIGINT) AS calls,
           CAST(sum(ct) AS BIGINT) AS contacted,
           CAST(sum(o) AS BIGINT) AS orders,
           CAST(sum(v) AS DECIMAL(18, 2)) AS revenue,
           count(DISTINCT m) AS n_months
    FROM selected_monthly_records
    GROUP BY ALL
), baselines AS (
    SELECT s AS segment, sum(v) / nullif(sum(c), 0) AS baseline_revenue_per_call
    FROM selected_monthly_records
    WHERE is_ranked
    GROUP BY ALL
)
SELECT reps.*,
       revenue / nullif(calls, 0) AS revenue_per_call,
       CASE WHEN calls >= 1000 AND contacted >= 100 THEN 'High'
            WHEN calls >= 200 AND contacted >= 30 THEN 'Medium'
            ELSE 'Low' END AS confidence,
       baseline_revenue_per_call,
       100 * (revenue_per_call / nullif(baseline_revenue_per_call, 0) - 1) AS revenue_lift
FROM reps
LEFT JOIN baselines USING (segment)

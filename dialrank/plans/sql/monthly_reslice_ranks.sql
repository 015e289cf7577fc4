-- uses: selected_monthly_records
SELECT s AS segment, rc AS rank_label,
       CAST(sum(c) AS BIGINT) AS calls,
       CAST(sum(ct) AS BIGINT) AS contacted,
       CAST(sum(o) AS BIGINT) AS orders,
       CAST(sum(v) AS DECIMAL(18, 2)) AS revenue,
       count(DISTINCT r) AS n_reps,
       100 * sum(c) / nullif(sum(sum(c)) OVER (PARTITION BY s), 0) AS call_share,
       100 * sum(v) / nullif(sum(sum(v)) OVER (PARTITION BY s), 0) AS revenue_share,
       sum(v) / nullif(sum(c), 0) AS revenue_per_call,
       100 * sum(o) / nullif(sum(c), 0) AS orders_per_100_calls
FROM selected_monthly_records
WHERE is_ranked
GROUP BY s, rc

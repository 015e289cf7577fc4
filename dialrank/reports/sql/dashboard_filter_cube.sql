-- uses: report_rows
SELECT month_label, segment, language_name, call_label AS rank_label,
       CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(contacted) AS BIGINT) AS contacted,
       CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(acquisitions) AS BIGINT) AS acquisitions,
       CAST(sum(actual_revenue) AS DECIMAL(18, 2)) AS revenue,
       count(DISTINCT rep_id) AS n_reps,
       sum(actual_revenue) / nullif(sum(calls), 0) AS revenue_per_call
FROM report_rows
WHERE language_name IS NOT NULL
GROUP BY CUBE (month_label, segment, language_name, call_label)
HAVING count(*) > 0

-- uses: report_rows
SELECT segment, call_label, contact_label,
       count(*) AS n_rows,
       count(DISTINCT rep_id) AS n_reps,
       CAST(sum(calls) AS BIGINT) AS calls,
       100 * sum(calls) / nullif(sum(sum(calls)) OVER (PARTITION BY segment), 0) AS call_share,
       sum(revenue) / nullif(sum(calls), 0) AS revenue_per_call,
       sum(revenue) / nullif(sum(contacted), 0) AS revenue_per_contact,
       sum(revenue) / nullif(sum(orders), 0) AS revenue_per_order
FROM report_rows
GROUP BY segment, call_label, contact_label

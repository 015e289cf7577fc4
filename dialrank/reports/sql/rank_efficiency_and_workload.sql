-- uses: segment_rank_report
SELECT basis, segment, rank_label,
       CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(contacted) AS BIGINT) AS contacted,
       sum(calls) / nullif(sum(contacted), 0) AS calls_per_contact,
       sum(revenue) / nullif(sum(calls), 0) AS revenue_per_call,
       100 * sum(orders) / nullif(sum(calls), 0) AS orders_per_100_calls
FROM segment_rank_report
GROUP BY basis, rank_label, ROLLUP (segment)

-- Sums and mean ranks per segment and rep.
-- uses: report_rows
SELECT segment, rep_id, rep,
       CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(contacted) AS BIGINT) AS contacted,
       CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(acquisitions) AS BIGINT) AS acquisitions,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
       avg(rank_calls) AS avg_rank_calls,
       avg(rank_contacted) AS avg_rank_contacted
FROM report_rows
GROUP BY ALL

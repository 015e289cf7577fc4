-- Sums per segment for all four call ranks, with zeros for a rank that nobody held.
-- uses: report_rows
SELECT segment, ranks.rank_calls,
       CAST(sum(if(own.rank_calls = ranks.rank_calls, calls, 0)) AS BIGINT) AS calls,
       CAST(sum(if(own.rank_calls = ranks.rank_calls, contacted, 0)) AS BIGINT) AS contacted,
       sum(if(own.rank_calls = ranks.rank_calls, revenue, 0)) AS revenue
FROM report_rows AS own, (VALUES (1), (2), (3), (4)) AS ranks(rank_calls)
WHERE own.rank_calls BETWEEN 1 AND 4
GROUP BY ALL

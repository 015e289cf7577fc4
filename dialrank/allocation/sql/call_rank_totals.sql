-- Calls and booked revenue per segment and call rank.
-- uses: report_rows
SELECT segment, rank_calls, CAST(sum(calls) AS BIGINT) AS calls, sum(revenue) AS revenue
FROM report_rows
WHERE rank_calls BETWEEN 1 AND 4
GROUP BY ALL

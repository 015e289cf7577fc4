-- uses: report_rows
WITH weeks AS (
    SELECT rank_date, segment, rank_calls,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
    FROM report_rows
    WHERE rank_calls BETWEEN 1 AND 4
    GROUP BY ALL
), judged AS (
    SELECT *,
           100 * revenue / nullif(sum(revenue) OVER ranks, 0)
               - 100 * calls / nullif(sum(calls) OVER ranks, 0) AS call_gap,
           CASE WHEN round(call_gap, 11) > 10 THEN 'under_allocated'
                WHEN round(call_gap, 11) < -10 THEN 'over_allocated'
                WHEN call_gap IS NOT NULL THEN 'balanced' END AS verdict
    FROM weeks
    WINDOW ranks AS (PARTITION BY rank_date, segment)
), numbered AS (
    SELECT *,
           rank_date - 7 * CAST(row_number() OVER (
               PARTITION BY segment, rank_calls, verdict ORDER BY rank_date
           ) AS INTEGER) AS island
    FROM judged
)
SELECT * EXCLUDE (island),
       if(verdict <> 'balanced',
          row_number() OVER (PARTITION BY segment, rank_calls, verdict, island ORDER BY rank_date),
          0) AS alert_weeks
FROM numbered

-- uses: report_rows
WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, rep_id, segment, language_name, month_label,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(greatest(sum(orders), 0) AS BIGINT) AS orders,
           CAST(NULL AS DOUBLE) AS expected_orders,
           CAST(1 AS DOUBLE) AS skill
    FROM report_rows
    WHERE language_name IS NOT NULL
    GROUP BY rep_id, segment, language_name, month_label
    HAVING sum(calls) > 0
    UNION ALL
    SELECT iteration + 1, rep_id, segment, language_name, month_label, calls, orders,
           sum(calls * market_rate) OVER own,
           (sum(orders) OVER own + 5) / (sum(calls * market_rate) OVER own + 5)
    FROM (
        SELECT *, sum(orders) OVER market / sum(calls * skill) OVER market AS market_rate
        FROM fitted
        WHERE iteration < 10
        WINDOW market AS (PARTITION BY segment, language_name, month_label)
    )
    WINDOW own AS (PARTITION BY rep_id)
)
SELECT rep_id,
       count(*) AS n_markets,
       CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(orders) AS BIGINT) AS orders,
       max(expected_orders) AS expected_orders,
       max(skill) AS skill
FROM fitted
WHERE iteration = 10
GROUP BY rep_id

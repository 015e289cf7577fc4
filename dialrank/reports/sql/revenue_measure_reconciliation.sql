-- uses: report_rows
WITH ranks AS (
    SELECT segment, rank_calls,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS stat_revenue,
           CAST(sum(actual_revenue) AS DECIMAL(18, 2)) AS actual_revenue,
           count(*) AS n_rows,
           count(*) FILTER (revenue <> actual_revenue) AS n_differing,
           sum(calls) AS calls
    FROM report_rows
    WHERE rank_calls BETWEEN 1 AND 4
    GROUP BY ALL
), places AS (
    SELECT segment, rank_calls,
           CAST(rank() OVER (peers ORDER BY 100 * stat_revenue / calls DESC, rank_calls DESC)
                AS INTEGER) AS stat_place,
           CAST(rank() OVER (peers ORDER BY 100 * actual_revenue / calls DESC, rank_calls DESC)
                AS INTEGER) AS actual_place
    FROM ranks
    WHERE calls > 0
    WINDOW peers AS (PARTITION BY segment)
)
SELECT ranks.* EXCLUDE (calls),
       100 * (stat_revenue - actual_revenue) / nullif(stat_revenue, 0) AS shortfall_percent,
       stat_place, actual_place,
       bool_and(stat_place IS NOT DISTINCT FROM actual_place) OVER (PARTITION BY segment) AS same_order
FROM ranks
LEFT JOIN places USING (segment, rank_calls)

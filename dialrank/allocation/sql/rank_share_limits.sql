-- uses: call_rank_totals
WITH every_rank AS (
    SELECT segment, rank_calls,
           coalesce(calls, 0) AS calls,
           100 * coalesce(calls, 0) / all_calls AS call_share,
           revenue / nullif(calls, 0) AS revenue_per_call
    FROM (
        SELECT segment, sum(calls) AS all_calls, unnest([1, 2, 3, 4]) AS rank_calls
        FROM call_rank_totals
        GROUP BY segment
    )
    LEFT JOIN call_rank_totals USING (segment, rank_calls)
    WHERE all_calls > 0
)
SELECT *,
       lead(revenue_per_call) OVER (
           PARTITION BY segment ORDER BY revenue_per_call DESC NULLS LAST, rank_calls DESC
       ) AS next_best,
       call_share < 5 AS under_floor,
       call_share > 40
           AND (revenue_per_call > 0 AND round(revenue_per_call - 1.5 * next_best, 11) >= 0) IS NOT TRUE
           AS over_cap
FROM every_rank

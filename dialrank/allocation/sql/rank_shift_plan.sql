-- uses: rank_share_limits, every_call_rank, segment_shift_readiness
WITH limited AS (
    SELECT segment, rank_calls, decision, calls, call_share, revenue_per_call,
           sum(calls) OVER ranks AS all_calls,
           100 * revenue / nullif(sum(revenue) OVER ranks, 0) AS revenue_share,
           decision = 'shift' AND sum(revenue) OVER ranks > 0 AS follows_revenue,
           if(revenue_per_call > 0 AND round(revenue_per_call - 1.5 * next_best, 11) >= 0, 100, 40)
               AS highest,
           least(greatest(call_share, 5), highest) AS allowed,
           if(decision = 'shift' OR rank_calls < 4, highest - allowed, 0) AS headroom
    FROM rank_share_limits
    JOIN every_call_rank USING (segment, rank_calls, calls)
    JOIN segment_shift_readiness USING (segment)
    WINDOW ranks AS (PARTITION BY segment)
), balanced AS (
    SELECT *,
           sum(call_share - allowed) OVER ranks AS spare,
           allowed + spare * CASE WHEN spare > 0 THEN headroom / sum(headroom) OVER ranks
                                  ELSE (allowed - 5) / sum(allowed - 5) OVER ranks END AS mended,
           if(follows_revenue, least(greatest(revenue_share, 5), highest) - mended, 0) AS wish
    FROM limited
    WINDOW ranks AS (PARTITION BY segment)
), pooled AS (
    SELECT *,
           sum(greatest(wish, 0)) OVER ranks AS all_up,
           sum(greatest(-wish, 0)) OVER ranks AS all_down,
           greatest(10 - sum(greatest(mended - call_share, 0)) OVER ranks, 0) AS step_left
    FROM balanced
    WINDOW ranks AS (PARTITION BY segment)
)
SELECT segment, rank_calls, decision, calls, call_share, revenue_share,
       mended + least(step_left, all_up, all_down) * CASE WHEN wish > 0 THEN wish / all_up
                                                          WHEN wish < 0 THEN wish / all_down
                                                          ELSE 0 END AS target_share,
       target_share - call_share AS shift_points,
       shift_points * all_calls / 100 AS calls_to_move,
       coalesce(calls_to_move * revenue_per_call, 0) AS revenue_effect,
       CASE WHEN calls_to_move >= 0.5 THEN 'increase'
            WHEN calls_to_move <= -0.5 THEN 'reduce'
            ELSE 'hold' END AS action
FROM pooled

-- uses: rep_scorecard, report_rows, segment_shift_readiness
WITH current_ranks AS (
    SELECT segment, rep_id, rank_calls
    FROM report_rows
    WHERE rank_calls BETWEEN 1 AND 4 AND rank_date = (SELECT max(rank_date) FROM kpi_export)
    GROUP BY segment, rep_id, rank_calls
    QUALIFY row_number() OVER (PARTITION BY segment, rep_id ORDER BY sum(calls) DESC, rank_calls) = 1
), reps AS (
    SELECT *,
           calls / n_weeks AS weekly_calls,
           (rank_calls >= 3 AND confidence = 'High' AND round(revenue_lift, 11) > 0) IS TRUE AS is_taker
    FROM rep_scorecard
    JOIN current_ranks USING (segment, rep_id)
    JOIN (SELECT segment, rep_id, count(DISTINCT rank_date) AS n_weeks FROM report_rows GROUP BY ALL)
        USING (segment, rep_id)
    WHERE calls > 0
), segments AS (
    SELECT segment,
           sum(weekly_calls) AS total,
           sum(if(rank_calls = 1, weekly_calls, 0)) AS r1,
           sum(if(rank_calls = 2, weekly_calls, 0)) AS r2,
           sum(if(is_taker, weekly_calls, 0)) AS takers
    FROM reps
    GROUP BY segment
), moves AS (
    SELECT *,
           least(if(scenario = 'fixed_700', 700, total / 10), greatest(r1 - total / 20, 0)) AS from_r1,
           if(scenario = 'fixed_700', 0, least(total / 10 - from_r1, greatest(r2 - total / 20, 0)))
               AS from_r2
    FROM segments
    JOIN segment_shift_readiness USING (segment),
    (VALUES ('fixed_700'), ('ten_points')) AS scenarios(scenario)
)
SELECT scenario, segment, rep_id, rank_calls, is_taker, weekly_calls,
       weekly_calls * CASE WHEN decision <> 'shift' OR takers = 0 THEN 0
                           WHEN is_taker THEN (from_r1 + from_r2) / takers
                           WHEN rank_calls = 1 THEN -from_r1 / r1
                           WHEN rank_calls = 2 THEN -from_r2 / r2
                           ELSE 0 END AS calls_moved,
       calls_moved * revenue_per_call AS weekly_gain,
       52 * weekly_gain AS yearly_gain
FROM reps
JOIN moves USING (segment)

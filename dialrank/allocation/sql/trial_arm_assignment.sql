-- uses: trial_rows
WITH strata AS (
    SELECT period_start + 14 AS period_start, rep_id, segment, coalesce(rank_calls, -1) AS rank_calls,
           sum(calls) AS calls
    FROM trial_rows
    GROUP BY ALL
), reps AS (
    SELECT *, CAST(sum(calls) OVER rep AS BIGINT) AS prior_calls,
           sha256(concat_ws(':', 7, period_start, rep_id)) AS draw
    FROM strata
    WINDOW rep AS (PARTITION BY period_start, rep_id)
    QUALIFY prior_calls > 0 AND row_number() OVER (rep ORDER BY calls DESC, segment, rank_calls) = 1
)
SELECT period_start, rep_id, segment, rank_calls, prior_calls,
       if((row_number() OVER drawn % 2 = 1) = regexp_matches(first(draw) OVER drawn, '[02468ace]$'),
          'experiment', 'control') AS arm
FROM reps
WINDOW drawn AS (PARTITION BY period_start, segment, rank_calls ORDER BY draw)

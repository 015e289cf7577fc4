-- uses: rep_totals
WITH callers AS (
    SELECT segment, rep_id, calls, greatest(orders, 0) AS orders FROM rep_totals WHERE calls > 0
), rated AS (
    SELECT *, orders / calls AS raw_rate, sum(orders) OVER peers / sum(calls) OVER peers AS segment_rate
    FROM callers
    WINDOW peers AS (PARTITION BY segment)
), spread AS (
    SELECT *,
           round(sum(calls * (raw_rate - segment_rate) ** 2 - segment_rate) OVER peers, 15)
               / sum(calls) OVER peers AS between_reps
    FROM rated
    WINDOW peers AS (PARTITION BY segment)
)
SELECT * EXCLUDE (between_reps),
       if(between_reps > 0, segment_rate / between_reps, NULL) AS prior_calls,
       coalesce((orders + prior_calls * segment_rate) / (calls + prior_calls), segment_rate)
           AS shrunk_rate
FROM spread

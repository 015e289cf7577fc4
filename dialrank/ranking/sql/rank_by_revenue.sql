-- uses: segment_ranks, facts_in_window
WITH earned AS (
    SELECT snapshot_date, rep_id, segment_key, language_id,
           CAST(coalesce(sum(stat_revenue), 0) AS DECIMAL(18, 2)) AS revenue
    FROM facts_in_window
    GROUP BY ALL
), rated AS (
    SELECT *,
           CAST(CAST(coalesce(CAST(revenue * 100 AS HUGEINT) * 10000000000 // nullif(n_calls, 0), 0)
                     AS DECIMAL(25, 0)) * 0.000000000001 AS DECIMAL(28, 12)) AS revenue_per_call
    FROM segment_ranks
    JOIN earned USING (snapshot_date, rep_id, segment_key, language_id)
), positioned AS (
    SELECT *,
           (sum(n_calls) OVER (peers ORDER BY revenue_per_call, n_reg, rep_id) - n_calls / 2)
               / sum(n_calls) OVER peers AS volume_position
    FROM rated
    WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id)
)
SELECT snapshot_date, rep_id, segment_key, language_id, n_calls, n_reg, revenue, revenue_per_call,
       rank_calls, CAST(if(n_calls > 0, ceil(4 * volume_position), -1) AS INTEGER) AS rank_revenue
FROM positioned

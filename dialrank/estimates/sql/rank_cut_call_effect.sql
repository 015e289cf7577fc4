-- uses: segment_ranks, feedback_audit
WITH positions AS (
    SELECT *, snapshot_date + 7 AS rank_date,
           (sum(n_calls) OVER (peers ORDER BY reg_per_call, n_reg, rep_id) - n_calls / 2)
               / sum(n_calls) OVER peers AS call_position
    FROM segment_ranks
    WHERE snapshot_date <= DATE '2024-06-16' AND rank_calls BETWEEN 1 AND 4
    WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id)
    QUALIFY 4 * n_calls <= sum(n_calls) OVER peers
), points AS (
    SELECT segment_key, lower_rank, rep_id, coalesce(call_share, 0) AS y,
           call_position - lower_rank / 4 AS x, x > 0 AS above, 1 - abs(x) / 0.125 AS w
    FROM (SELECT *, unnest([1, 2, 3]) AS lower_rank FROM positions)
    LEFT JOIN feedback_audit USING (rank_date, segment_key, language_id, rep_id)
), centred AS (
    SELECT *, sum(w * x) OVER side / sum(w) OVER side AS mean_x, x - mean_x AS dx,
           sum(w * y) OVER side / sum(w) OVER side AS mean_y,
           least(count(DISTINCT rep_id) OVER side, count(DISTINCT x) OVER side) AS variety
    FROM points
    WHERE abs(x) < 0.125
    WINDOW side AS (PARTITION BY segment_key, lower_rank, above)
), fitted AS (
    SELECT *, nullif(sum(w * dx * dx) OVER side, 0) AS spread,
           sum(w * dx * y) OVER side / spread AS slope,
           w * (1 / sum(w) OVER side - mean_x * dx / spread) * (y - mean_y - slope * dx) AS influence
    FROM centred
    WINDOW side AS (PARTITION BY segment_key, lower_rank, above)
), errors AS (
    SELECT segment_key, lower_rank, sqrt(sum(total * total)) AS error
    FROM (
        SELECT segment_key, lower_rank, sum(if(above, influence, -influence)) AS total
        FROM fitted
        GROUP BY segment_key, lower_rank, rep_id
    )
    GROUP BY ALL
), cuts AS (
    SELECT segment_key, lower_rank,
           count(*) FILTER (NOT above) AS n_below,
           count(*) FILTER (above) AS n_above,
           count(DISTINCT above) = 2 AND min(variety) >= 5 AS supported,
           any_value(mean_y - slope * mean_x) FILTER (NOT above) AS from_below,
           any_value(mean_y - slope * mean_x) FILTER (above) AS from_above
    FROM fitted
    GROUP BY segment_key, lower_rank
)
SELECT segment_key, lower_rank, coalesce(n_below, 0) AS n_below, coalesce(n_above, 0) AS n_above,
       if(supported, from_below, NULL) AS share_below,
       if(supported, from_above, NULL) AS share_above,
       share_above - share_below AS jump,
       if(supported, error, NULL) AS std_error
FROM (SELECT DISTINCT segment_key, lower_rank FROM points)
LEFT JOIN cuts USING (segment_key, lower_rank)
LEFT JOIN errors USING (segment_key, lower_rank)

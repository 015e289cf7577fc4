-- uses: segment_ranks, counted_facts, rep_tenure_by_week
WITH counts AS (
    SELECT window_weeks, snapshot_date, rep_id, segment_key, language_id,
           count(*) FILTER (kind = 'call') AS n_calls,
           count(*) FILTER (kind = 'order') AS n_reg
    FROM counted_facts
    JOIN (SELECT *, unnest([4, 13]) AS window_weeks FROM rep_tenure_by_week) USING (rep_id)
    WHERE activity_date BETWEEN snapshot_date - 7 * window_weeks AND snapshot_date
    GROUP BY ALL
), others AS (
    SELECT window_weeks, snapshot_date, rep_id, segment_key, language_id,
           (sum(n_calls) OVER (peers ORDER BY n_reg * 1000000000000 // nullif(n_calls, 0), n_reg, rep_id)
            - n_calls / 2) / sum(n_calls) OVER peers AS volume_position,
           CAST(if(n_calls > 0, ceil(4 * volume_position), -1) AS INTEGER) AS quartile
    FROM counts
    WINDOW peers AS (PARTITION BY window_weeks, snapshot_date, segment_key, language_id)
), crossed AS (
    SELECT window_weeks, segment_key, rank_calls AS base_rank, coalesce(quartile, 0) AS other_rank,
           count(*) AS n_rows
    FROM (SELECT *, unnest([4, 13]) AS window_weeks FROM segment_ranks)
    LEFT JOIN others USING (window_weeks, snapshot_date, rep_id, segment_key, language_id)
    GROUP BY ALL
)
SELECT *,
       100 * n_rows / sum(n_rows) OVER (PARTITION BY window_weeks, segment_key, base_rank) AS row_share
FROM crossed

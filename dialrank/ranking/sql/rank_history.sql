-- The weekly rank table. A rank is the rep's volume position times four, rounded up.
-- uses: rank_window_counts, rep_tenure_by_week, course_segments
WITH rated AS (
    SELECT *,
           CAST(coalesce(n_reg * 1000000000000 // nullif(n_contacted, 0), 0) * 0.000000000001
                AS DECIMAL(18, 12)) AS reg_per_contacted,
           CAST(coalesce(n_reg * 1000000000000 // nullif(n_calls, 0), 0) * 0.000000000001
                AS DECIMAL(18, 12)) AS reg_per_call
    FROM rank_window_counts
), positioned AS (
    SELECT *,
           (sum(n_contacted) OVER (peers ORDER BY reg_per_contacted, n_reg, rep_id) - n_contacted / 2)
               / sum(n_contacted) OVER peers AS contact_position,
           (sum(n_calls) OVER (peers ORDER BY reg_per_call, n_reg, rep_id) - n_calls / 2)
               / sum(n_calls) OVER peers AS call_position
    FROM rated
    WINDOW peers AS (PARTITION BY snapshot_date, category, language_id)
)
SELECT rep_id, snapshot_date, coalesce(segment_key, -1) AS segment_key, language_id,
       age_months, age_weeks, is_new_hire, n_calls, n_contacted, n_reg,
       reg_per_contacted, reg_per_call,
       CAST(if(n_contacted > 0, ceil(4 * contact_position), -1) AS INTEGER) AS rank_contacted,
       CAST(if(n_calls > 0, ceil(4 * call_position), -1) AS INTEGER) AS rank_calls
FROM positioned
JOIN rep_tenure_by_week USING (rep_id, snapshot_date)
LEFT JOIN (SELECT DISTINCT category, segment_key FROM course_segments) USING (category)

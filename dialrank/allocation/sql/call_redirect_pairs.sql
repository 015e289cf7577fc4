-- uses: rep_scorecard, report_rows
WITH lined_up AS (
    SELECT *,
           row_number() OVER (PARTITION BY segment ORDER BY 100 * revenue / calls DESC, rep_id) AS place,
           count(*) OVER (PARTITION BY segment) AS n_reps
    FROM rep_scorecard
    JOIN (SELECT segment, rep_id, count(DISTINCT rank_date) AS n_weeks FROM report_rows GROUP BY ALL)
        USING (segment, rep_id)
    WHERE confidence = 'High' AND segment IN ('Biblical Related', 'Hebrew Related')
)
SELECT strong.segment,
       CAST(strong.place AS INTEGER) AS pair_no,
       weak.rep_id AS from_rep_id,
       strong.rep_id AS to_rep_id,
       weak.calls / weak.n_weeks AS weekly_calls,
       weekly_calls * (strong.revenue_per_call - weak.revenue_per_call) AS weekly_gain
FROM lined_up AS strong
JOIN lined_up AS weak ON weak.segment = strong.segment AND weak.place = strong.n_reps + 1 - strong.place
WHERE strong.place <= least(5, strong.n_reps // 2)

-- uses: report_rows, rep_scorecard
WITH running AS (
    SELECT segment, rep_id, activity_date,
           sum(calls) OVER so_far AS calls_so_far, sum(contacted) OVER so_far AS contacted_so_far
    FROM report_rows
    WINDOW so_far AS (PARTITION BY segment, rep_id ORDER BY activity_date)
), reached AS (
    SELECT segment, rep_id,
           min(activity_date) FILTER (calls_so_far >= 200 AND contacted_so_far >= 30) AS medium_date,
           min(activity_date) FILTER (calls_so_far >= 1000 AND contacted_so_far >= 100) AS high_date
    FROM running
    GROUP BY ALL
)
SELECT segment, rep_id, calls, contacted, confidence, medium_date, high_date
FROM rep_scorecard
JOIN reached USING (segment, rep_id)

-- uses: report_rows
WITH days AS (
    SELECT segment, rep_id, activity_date, sum(calls) AS calls, sum(revenue) > 0 AS earning
    FROM report_rows
    GROUP BY ALL
), followed AS (
    SELECT *,
           min(activity_date) FILTER (earning)
               OVER (PARTITION BY segment, rep_id ORDER BY activity_date DESC) AS next_earning_day
    FROM days
)
SELECT segment, rep_id,
       min(activity_date) AS first_day,
       max(activity_date) AS last_day,
       count(*) AS n_days,
       CAST(sum(calls) AS BIGINT) AS calls,
       next_earning_day IS NULL AS is_open
FROM followed
WHERE NOT earning
GROUP BY segment, rep_id, next_earning_day
HAVING sum(calls) >= 1000

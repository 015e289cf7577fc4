SELECT week_start, category, language_id,
       count(*) FILTER (NOT is_late) AS n_rows,
       CAST(coalesce(sum(call_counter) FILTER (NOT is_late), 0) AS BIGINT) AS calls,
       count(*) FILTER (is_late) AS n_late
FROM (
    SELECT *,
           CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS week_start,
           CAST(loaded_at AS DATE) >= week_start + 14 AS is_late
    FROM fact_calls
    JOIN dim_semester USING (semester_key)
    WHERE activity_ts IS NOT NULL
)
GROUP BY ALL

-- uses: snapshot_sundays
SELECT DISTINCT rep_id, snapshot_date,
       CAST(date_diff('month', date_trunc('month', start_date), date_trunc('month', snapshot_date))
            AS INTEGER) AS age_months,
       CAST((snapshot_date - start_date + dayofweek(start_date)) // 7 AS INTEGER) AS age_weeks,
       CAST(coalesce(snapshot_date - start_date <= 60, false) AS INTEGER) AS is_new_hire
FROM roster
JOIN snapshot_sundays USING (snapshot_date)
JOIN dim_rep USING (rep_id)

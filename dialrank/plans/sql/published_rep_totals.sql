-- Each rep's records in the monthly extract by language, if no two reps are merged.
-- uses: report_rows
SELECT rep_id,
       count(DISTINCT (month_label, segment, language_name, call_label, contact_label)) AS n_records,
       CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(actual_revenue) AS DECIMAL(18, 2)) AS revenue
FROM report_rows
WHERE language_name IS NOT NULL
GROUP BY rep_id

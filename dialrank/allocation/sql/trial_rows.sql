-- The report rows of the segments on trial, with the start of their fortnight.
-- uses: report_rows
SELECT *, DATE '2023-12-31' + 14 * CAST(floor((activity_date - DATE '2023-12-31') / 14) AS INTEGER)
           AS period_start
FROM report_rows
WHERE segment IN ('Biblical Related', 'Hebrew Related')

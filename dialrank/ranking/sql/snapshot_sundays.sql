-- The snapshot Sundays of the default period.
SELECT CAST(sunday AS DATE) AS snapshot_date
FROM generate_series(DATE '2023-12-31', DATE '2024-06-23', INTERVAL 7 DAY) AS calendar(sunday)

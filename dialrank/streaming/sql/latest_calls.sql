SELECT *, min(loaded_at) OVER versions AS first_loaded_at, count(*) OVER versions AS n_deliveries
FROM fact_calls
WINDOW versions AS (PARTITION BY call_id)
QUALIFY row_number() OVER (versions ORDER BY loaded_at DESC) = 1

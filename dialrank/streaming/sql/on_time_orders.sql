SELECT * FROM fact_orders WHERE activity_ts BETWEEN loaded_at - INTERVAL 336 HOUR AND loaded_at

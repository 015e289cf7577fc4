SELECT * FROM fact_leads WHERE activity_ts BETWEEN loaded_at - INTERVAL 336 HOUR AND loaded_at

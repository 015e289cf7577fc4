-- uses: on_time_calls AS fact_calls, on_time_leads AS fact_leads, on_time_orders AS fact_orders
-- uses: rank_window_counts
SELECT * FROM rank_window_counts

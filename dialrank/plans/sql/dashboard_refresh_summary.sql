-- uses: kpi_daily_view AS kpi_export, segment_rank_report
SELECT basis, segment, rank_label, calls, contacted, orders, revenue, n_reps,
       call_share, revenue_share, revenue_per_call, orders_per_100_calls
FROM segment_rank_report

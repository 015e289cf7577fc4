-- uses: keyed_kpi_view
SELECT activity_date, rank_date, segment, language_name, rep_id, rep_name,
       contacted, acquisitions, orders, actual_revenue, stat_revenue, upsales, calls,
       rank_contacted, rank_calls
FROM keyed_kpi_view

-- The export's rows that have a segment, with missing measures as 0 and the labels to publish.
SELECT activity_date, rank_date, segment, language_name, rep_id, rank_calls, rank_contacted,
       coalesce(calls, 0) AS calls,
       coalesce(contacted, 0) AS contacted,
       coalesce(orders, 0) AS orders,
       coalesce(acquisitions, 0) AS acquisitions,
       coalesce(stat_revenue, 0) AS revenue,
       coalesce(actual_revenue, 0) AS actual_revenue,
       coalesce(upsales, 0) AS upsales,
       strftime(activity_date, '%Y-%m') AS month_label,
       'Rep-' || upper(left(md5(CAST(rep_id AS VARCHAR)), 6)) AS rep,
       coalesce(if(rank_calls = -1, 'Unranked', 'R' || rank_calls), 'NA') AS call_label,
       coalesce(if(rank_contacted = -1, 'Unranked', 'R' || rank_contacted), 'NA') AS contact_label
FROM kpi_export
WHERE segment IS NOT NULL

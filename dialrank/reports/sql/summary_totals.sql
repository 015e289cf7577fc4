-- uses: report_rows
SELECT CAST(coalesce(sum(calls), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(contacted), 0) AS BIGINT) AS contacted,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(acquisitions), 0) AS BIGINT) AS acquisitions,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(upsales), 0) AS DECIMAL(18, 2)) AS upsales,
       count(DISTINCT rep_id) AS n_reps,
       min(activity_date) AS date_min,
       max(activity_date) AS date_max
FROM report_rows

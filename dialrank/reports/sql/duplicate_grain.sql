SELECT activity_date, rep_id, language_name, segment,
       count(*) AS n_rows,
       count(DISTINCT sheet) AS n_versions,
       count(DISTINCT (rank_calls, rank_contacted)) > 1 AS ranks_differ,
       CAST(coalesce(sum(calls), 0) AS BIGINT) AS calls
FROM kpi_export AS sheet
GROUP BY ALL
HAVING count(*) > 1

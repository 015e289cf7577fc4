-- uses: kpi_facts
SELECT * FROM (
    SELECT activity_date, rank_date, segment_key, language_id, rep_id,
           CAST(sum(contacted) AS BIGINT) AS contacted,
           CAST(sum(acquisitions) AS BIGINT) AS acquisitions,
           CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(actual_revenue) AS DECIMAL(18, 2)) AS actual_revenue,
           CAST(sum(stat_revenue) AS DECIMAL(18, 2)) AS stat_revenue,
           CAST(sum(upsales) AS DECIMAL(18, 2)) AS upsales,
           CAST(sum(calls) AS BIGINT) AS calls
    FROM kpi_facts
    GROUP BY ALL
)
WHERE contacted <> 0 OR acquisitions <> 0 OR orders <> 0 OR calls <> 0
   OR actual_revenue <> 0 OR stat_revenue <> 0 OR upsales <> 0

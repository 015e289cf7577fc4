-- uses: kpi_daily_view
SELECT segment, language_name, rank_calls,
       CAST(sum(calls) AS BIGINT) AS calls,
       CAST(sum(contacted) AS BIGINT) AS contacted,
       CAST(sum(orders) AS BIGINT) AS orders,
       100 * sum(orders) / nullif(sum(calls), 0) AS orders_per_100_calls,
       100 * sum(orders) / nullif(sum(contacted), 0) AS orders_per_100_contacts
FROM kpi_daily_view
GROUP BY segment, language_name, rank_calls

-- Every format must give the totals of the view itself.
-- uses: kpi_daily_view
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (
    SELECT strftime(activity_date, '%Y-%m') AS month_label,
           count(*) AS n_rows,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(contacted) AS BIGINT) AS contacted,
           CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(stat_revenue) AS DECIMAL(18, 2)) AS stat_revenue,
           CAST(sum(upsales) AS DECIMAL(18, 2)) AS upsales,
           count(*) - count(segment) AS n_null_segment,
           count(*) - count(rep_name) AS n_null_name,
           count(*) - count(rank_calls) AS n_null_rank,
           CAST(coalesce(sum(length(rep_name)), 0) AS BIGINT) AS name_chars
    FROM kpi_daily_view
    GROUP BY ALL
)

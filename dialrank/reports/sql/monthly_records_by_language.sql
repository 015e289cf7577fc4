-- uses: report_rows
SELECT month_label AS m, segment AS s, language_name AS l, rep AS r,
       call_label AS rc, contact_label AS ro,
       CAST(sum(calls) AS BIGINT) AS c,
       CAST(sum(contacted) AS BIGINT) AS ct,
       CAST(sum(orders) AS BIGINT) AS o,
       CAST(sum(acquisitions) AS BIGINT) AS a,
       CAST(sum(actual_revenue) AS DECIMAL(18, 2)) AS v,
       CAST(sum(upsales) AS DECIMAL(18, 2)) AS u
FROM report_rows
WHERE language_name IS NOT NULL
GROUP BY ALL

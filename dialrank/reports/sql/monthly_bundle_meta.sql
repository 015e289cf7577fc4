-- uses: report_rows
WITH variants(variant, scope_tag) AS (
    VALUES ('by_segment', NULL), ('by_language', NULL), ('live', 'live_segments_only')
), candidates AS (
    SELECT *, 'by_segment' AS variant, NULL AS language, true AS used FROM report_rows
    UNION ALL
    SELECT *, 'by_language', language_name, true FROM report_rows WHERE language_name IS NOT NULL
    UNION ALL
    SELECT *, 'live', language_name,
           segment IN ('Biblical Related', 'Hebrew Related') AND language_name IN ('English', 'Spanish')
    FROM report_rows WHERE language_name IS NOT NULL
)
SELECT variant,
       min(activity_date) FILTER (used) AS date_min,
       max(activity_date) FILTER (used) AS date_max,
       coalesce(list_sort(list(DISTINCT month_label) FILTER (used)), []) AS months,
       coalesce(list_sort(list(DISTINCT segment) FILTER (used)), []) AS segments,
       if(variant = 'by_segment', NULL, coalesce(list_sort(list(DISTINCT language) FILTER (used)), []))
           AS languages,
       count(DISTINCT (month_label, segment, language, rep, call_label, contact_label)) FILTER (used)
           AS total_rows,
       count(used) AS rows_before,
       count(*) FILTER (used) AS rows_after,
       100 * rows_after / nullif(rows_before, 0) AS percent_kept,
       scope_tag
FROM variants
LEFT JOIN candidates USING (variant)
GROUP BY variant, scope_tag

-- uses: summary_totals, segment_overview, segment_rank_report, rep_scorecard
WITH records AS (
    SELECT *, 'totals' AS section FROM summary_totals
    UNION ALL BY NAME
    SELECT *, 'segments' AS section FROM segment_overview
    UNION ALL BY NAME
    SELECT *, 'seg_rank_' || basis AS section FROM segment_rank_report
    UNION ALL BY NAME
    SELECT *, 'employees' AS section FROM rep_scorecard
), sections AS (
    SELECT unnest(['totals', 'segments', 'seg_rank_calls', 'seg_rank_contacted', 'employees']) AS section
)
SELECT section,
       count(calls) AS n_records,
       CAST(coalesce(sum(calls), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(contacted), 0) AS BIGINT) AS contacted,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(acquisitions), 0) AS BIGINT) AS acquisitions,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue
FROM sections
LEFT JOIN records USING (section)
GROUP BY section

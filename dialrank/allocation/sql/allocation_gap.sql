-- uses: segment_rank_report
SELECT basis, segment, rank_label, call_share, contact_share, revenue_share,
       revenue_share - call_share AS call_gap,
       revenue_share - contact_share AS contact_gap,
       CASE WHEN round(call_gap, 11) > 10 THEN 'under_allocated'
            WHEN round(call_gap, 11) < -10 THEN 'over_allocated'
            WHEN call_gap IS NOT NULL THEN 'balanced' END AS verdict
FROM segment_rank_report

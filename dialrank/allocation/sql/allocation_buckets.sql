-- uses: kpi_view_by_segment_key AS kpi_export, rep_scorecard, segment_ranks
WITH reliable AS (
    SELECT *, segment AS segment_key
    FROM rep_scorecard
    QUALIFY sum(calls) OVER (PARTITION BY segment) >= 1000
        AND sum(contacted) OVER (PARTITION BY segment) >= 100
), latest AS (
    SELECT * FROM segment_ranks
    WHERE snapshot_date = DATE '2024-06-23'
    QUALIFY row_number() OVER (PARTITION BY segment_key, rep_id ORDER BY n_calls DESC, language_id) = 1
)
SELECT segment_key, rep_id, language_id, rank_calls, is_new_hire, calls, confidence, revenue_lift,
       CASE WHEN rank_calls IN (1, -1) OR is_new_hire = 1 THEN 'explore'
            WHEN rank_calls IN (3, 4) AND round(revenue_lift, 11) > 0 AND confidence = 'High'
                THEN 'exploit'
            ELSE 'develop' END AS bucket_name
FROM reliable
JOIN latest USING (segment_key, rep_id)

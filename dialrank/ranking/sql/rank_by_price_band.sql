-- uses: facts_in_window
WITH prices AS (
    SELECT semester_key,
           if(sum(stat_revenue) * sum(count(*)) OVER peers
              > sum(sum(stat_revenue)) OVER peers * count(*), 'high', 'low') AS band
    FROM fact_orders
    JOIN dim_semester USING (semester_key)
    WHERE stat_revenue > 0
    GROUP BY semester_key, category
    WINDOW peers AS (PARTITION BY category)
), counts AS (
    SELECT snapshot_date, rep_id, segment_key, language_id,
           coalesce(band, 'unpriced') AS price_band,
           count(*) FILTER (kind = 'call') AS n_calls,
           count(*) FILTER (kind = 'order') AS n_reg
    FROM facts_in_window
    LEFT JOIN prices USING (semester_key)
    WHERE kind <> 'contact' AND segment_key <> -1
    GROUP BY ALL
), positioned AS (
    SELECT *,
           (sum(n_calls) OVER (peers ORDER BY n_reg * 1000000000000 // nullif(n_calls, 0), n_reg, rep_id)
            - n_calls / 2) / sum(n_calls) OVER peers AS volume_position
    FROM counts
    WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id, price_band)
)
SELECT * EXCLUDE (volume_position),
       CAST(if(n_calls > 0, ceil(4 * volume_position), -1) AS INTEGER) AS rank_calls
FROM positioned

-- uses: segment_ranks
WITH numbered AS (
    SELECT *,
           snapshot_date - 7 * CAST(row_number() OVER (
               PARTITION BY rep_id, segment_key, language_id, rank_calls ORDER BY snapshot_date
           ) AS INTEGER) AS island
    FROM segment_ranks
), spells AS (
    SELECT rep_id, segment_key, language_id,
           min(snapshot_date) AS first_sunday, max(snapshot_date) AS last_sunday,
           rank_calls, count(*) AS n_weeks
    FROM numbered
    GROUP BY rep_id, segment_key, language_id, rank_calls, island
)
SELECT spells.*, earlier.rank_calls AS previous_rank, last_sunday = DATE '2024-06-23' AS is_current
FROM spells
LEFT JOIN (SELECT *, snapshot_date + 7 AS first_sunday FROM segment_ranks) AS earlier
    USING (rep_id, segment_key, language_id, first_sunday)

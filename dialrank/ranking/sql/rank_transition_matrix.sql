-- uses: segment_ranks
WITH moves AS (
    SELECT earlier.segment_key, earlier.language_id,
           earlier.rank_calls AS from_rank,
           coalesce(later.rank_calls, 0) AS to_rank,
           count(*) AS n_moves
    FROM segment_ranks AS earlier
    LEFT JOIN segment_ranks AS later
      ON later.rep_id = earlier.rep_id
     AND later.segment_key = earlier.segment_key
     AND later.language_id = earlier.language_id
     AND later.snapshot_date = earlier.snapshot_date + 7
    WHERE earlier.snapshot_date <= DATE '2024-06-16'
    GROUP BY ALL
)
SELECT *,
       n_moves / sum(n_moves) OVER (PARTITION BY segment_key, language_id, from_rank) AS probability
FROM moves

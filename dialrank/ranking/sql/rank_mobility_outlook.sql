-- uses: rank_transition_matrix
WITH RECURSIVE kept AS (
    SELECT * FROM rank_transition_matrix WHERE from_rank > 0 AND to_rank > 0
), cells AS (
    SELECT *, unnest([1, 2, 3, 4]) AS to_rank
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS from_rank
          FROM (SELECT DISTINCT segment_key, language_id FROM kept))
), weekly AS MATERIALIZED (
    SELECT segment_key, language_id, from_rank, to_rank,
           coalesce(
               coalesce(n_moves, 0)
                   / sum(n_moves) OVER (PARTITION BY segment_key, language_id, from_rank),
               if(from_rank = to_rank, 1, 0)
           ) AS chance
    FROM cells
    LEFT JOIN kept USING (segment_key, language_id, from_rank, to_rank)
), ahead AS (
    SELECT segment_key, language_id, 1 AS weeks_ahead, from_rank, to_rank, chance AS probability
    FROM weekly
    UNION ALL
    SELECT ahead.segment_key, ahead.language_id, weeks_ahead + 1, ahead.from_rank, weekly.to_rank,
           sum(probability * chance)
    FROM ahead
    JOIN weekly
      ON weekly.segment_key = ahead.segment_key
     AND weekly.language_id = ahead.language_id
     AND weekly.from_rank = ahead.to_rank
    WHERE weeks_ahead < 52
    GROUP BY ALL
)
SELECT * FROM ahead WHERE weeks_ahead IN (1, 4, 13, 52)

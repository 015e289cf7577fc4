-- uses: report_rows
WITH ranks AS (
    SELECT segment, language_name, rank_calls,
           CAST(sum(calls) AS BIGINT) AS calls, sum(orders) AS orders
    FROM report_rows
    WHERE rank_calls BETWEEN 1 AND 4
    GROUP BY ALL
    HAVING sum(calls) > 0
), pairs AS (
    SELECT below.segment, below.language_name, below.rank_calls AS lower_rank,
           below.calls AS lower_calls, above.calls AS upper_calls,
           below.orders / below.calls AS lower_rate, above.orders / above.calls AS upper_rate,
           (below.orders + above.orders) / (below.calls + above.calls) AS pooled
    FROM ranks AS below
    JOIN ranks AS above
      ON above.segment = below.segment
     AND above.language_name IS NOT DISTINCT FROM below.language_name
     AND above.rank_calls = below.rank_calls + 1
)
SELECT * EXCLUDE (pooled),
       CASE WHEN pooled > 0
            THEN (upper_rate - lower_rate) / sqrt(pooled * (1 / lower_calls + 1 / upper_calls))
       END AS z_score,
       (z_score > 1.96) IS TRUE AS separated
FROM pairs

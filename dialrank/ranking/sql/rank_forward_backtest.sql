-- uses: segment_ranks, counted_facts
WITH outcomes AS (
    SELECT ranks.snapshot_date, ranks.rep_id, ranks.segment_key, ranks.language_id,
           rank_calls, n_calls, n_reg,
           count(*) FILTER (kind = 'call') AS later_calls,
           count(*) FILTER (kind = 'order') AS later_reg
    FROM segment_ranks AS ranks
    LEFT JOIN counted_facts AS fact
      ON fact.rep_id = ranks.rep_id
     AND fact.segment_key = ranks.segment_key
     AND fact.language_id = ranks.language_id
     AND fact.activity_date BETWEEN ranks.snapshot_date + 1 AND ranks.snapshot_date + 28
    WHERE rank_calls > 0 AND ranks.snapshot_date <= DATE '2024-05-26'
    GROUP BY ALL
)
SELECT snapshot_date, segment_key, rank_calls,
       count(*) AS n_rows,
       CAST(sum(n_calls) AS BIGINT) AS past_calls,
       CAST(sum(n_reg) AS BIGINT) AS past_reg,
       CAST(sum(later_calls) AS BIGINT) AS next_calls,
       CAST(sum(later_reg) AS BIGINT) AS next_reg,
       100 * past_reg / nullif(past_calls, 0) AS past_rate,
       100 * next_reg / nullif(next_calls, 0) AS next_rate
FROM outcomes
GROUP BY snapshot_date, segment_key, rank_calls

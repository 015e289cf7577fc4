-- uses: segment_ranks
SELECT snapshot_date, segment_key, language_id, basis, quartile,
       count(*) AS n_reps,
       CAST(sum(weight) AS BIGINT) AS volume,
       100 * count(*) / sum(count(*)) OVER peers AS head_share,
       100 * sum(weight) / sum(sum(weight)) OVER peers AS volume_share,
       min(ratio) AS min_ratio,
       max(ratio) AS max_ratio
FROM (
    SELECT *, 'calls' AS basis, rank_calls AS quartile, n_calls AS weight, reg_per_call AS ratio
    FROM segment_ranks
    UNION ALL
    SELECT *, 'contacted', rank_contacted, n_contacted, reg_per_contacted FROM segment_ranks
)
WHERE quartile <> -1
GROUP BY snapshot_date, segment_key, language_id, basis, quartile
WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id, basis)

-- uses: segment_ranks
SELECT snapshot_date, rep_id, segment_key, language_id,
       rank_calls IN (1, -1) OR is_new_hire = 1 AS is_explore,
       n_calls, n_contacted,
       if(is_explore, greatest(200 - n_calls, 0), 0) AS calls_short,
       greatest(30 - n_contacted, 0) AS contacts_short
FROM segment_ranks
WHERE calls_short > 0 OR contacts_short > 0

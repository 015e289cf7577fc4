-- uses: segment_ranks
SELECT snapshot_date, rep_id, segment_key, language_id, n_calls, n_contacted, n_reg,
       rank_contacted, rank_calls
FROM segment_ranks

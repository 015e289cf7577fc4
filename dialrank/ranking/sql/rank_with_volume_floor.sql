-- uses: segment_ranks
SELECT snapshot_date, rep_id, segment_key, language_id, n_calls, n_contacted, below_floor,
       ranks.rank_calls AS raw_rank_calls,
       ranks.rank_contacted AS raw_rank_contacted,
       if(below_floor, -1, ranks.rank_calls) AS rank_calls,
       if(below_floor, -1, ranks.rank_contacted) AS rank_contacted
FROM (SELECT *, n_contacted < 20 OR n_calls < 100 AS below_floor FROM segment_ranks) AS ranks

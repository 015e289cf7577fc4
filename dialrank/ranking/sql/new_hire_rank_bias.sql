-- uses: segment_ranks
SELECT segment_key, is_new_hire,
       if(age_months IS NULL, NULL, least(greatest(age_months, 0), 12)) AS tenure_months,
       count(*) AS n_rows,
       count(DISTINCT rep_id) AS n_reps,
       count(*) FILTER (rank_calls = -1) AS n_unranked,
       avg(if(rank_calls = 1, 100, 0)) FILTER (rank_calls <> -1) AS r1_share,
       avg(if(rank_calls = 4, 100, 0)) FILTER (rank_calls <> -1) AS r4_share,
       100 * sum(n_reg) / nullif(sum(n_calls), 0) AS reg_per_100_calls
FROM segment_ranks
GROUP BY ALL

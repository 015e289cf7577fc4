-- uses: facts_in_window
SELECT snapshot_date, rep_id, category, language_id,
       count(category) FILTER (kind = 'call') AS n_calls,
       count(category) FILTER (kind = 'contact') AS n_contacted,
       count(category) FILTER (kind = 'order') AS n_reg
FROM facts_in_window
GROUP BY ALL

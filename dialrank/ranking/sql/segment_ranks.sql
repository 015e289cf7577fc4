-- The rank rows of the named segments.
-- uses: rank_history
SELECT * FROM rank_history WHERE segment_key <> -1

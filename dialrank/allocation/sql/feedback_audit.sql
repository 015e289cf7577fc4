-- uses: daily_activity_totals, segment_ranks
WITH weeks AS (
    SELECT rank_date, segment_key, language_id, rep_id,
           CAST(sum(calls) AS BIGINT) AS calls,
           100 * sum(calls)
               / nullif(sum(sum(calls)) OVER (PARTITION BY rank_date, segment_key, language_id), 0)
               AS call_share
    FROM daily_activity_totals
    JOIN (SELECT DISTINCT rep_id, snapshot_date AS rank_date FROM roster) USING (rep_id, rank_date)
    WHERE segment_key <> -1 AND language_id IS NOT NULL
    GROUP BY rank_date, segment_key, language_id, rep_id
), earlier_ranks AS (
    SELECT snapshot_date + 7 AS rank_date, segment_key, language_id, rep_id, rank_calls AS prior_rank
    FROM segment_ranks
), earlier_shares AS (
    SELECT rank_date + 7 AS rank_date, segment_key, language_id, rep_id, call_share AS prior_share
    FROM weeks
)
SELECT * FROM weeks
LEFT JOIN earlier_ranks USING (rank_date, segment_key, language_id, rep_id)
LEFT JOIN earlier_shares USING (rank_date, segment_key, language_id, rep_id)

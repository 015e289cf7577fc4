-- uses: keyed_kpi_view, segment_ranks
WITH weeks AS (
    SELECT rank_date, rep_id, segment_key, language_id, rank_calls AS week_rank,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(stat_revenue) AS DECIMAL(18, 2)) AS stat_revenue
    FROM keyed_kpi_view
    WHERE segment_key <> -1 AND coalesce(rank_calls, -1) = -1
    GROUP BY ALL
)
SELECT weeks.* EXCLUDE (week_rank),
       CASE
           WHEN week_rank = -1 THEN 'no_calls_in_window'
           WHEN earlier.rank_calls IS NOT NULL THEN 'lapsed'
           ELSE 'never_ranked'
       END AS cause,
       earlier.rank_calls AS last_rank,
       earlier.snapshot_date AS last_rank_date
FROM weeks
ASOF LEFT JOIN (SELECT * FROM segment_ranks WHERE rank_calls > 0) AS earlier
  ON earlier.rep_id = weeks.rep_id
 AND earlier.segment_key = weeks.segment_key
 AND earlier.language_id = weeks.language_id
 AND weeks.rank_date > earlier.snapshot_date

-- uses: kpi_facts, segment_ranks
WITH weeks AS (
    SELECT rank_date, segment_key, rank_calls,
           CAST(sum(calls) AS BIGINT) AS calls,
           CAST(sum(stat_revenue) AS DECIMAL(18, 2)) AS revenue
    FROM kpi_facts
    JOIN (SELECT *, snapshot_date AS rank_date FROM segment_ranks)
        USING (rank_date, rep_id, segment_key, language_id)
    WHERE rank_calls > 0 AND coalesce(call_id, order_id) IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       100 * revenue / nullif(sum(revenue) OVER ranks, 0)
           - 100 * calls / nullif(sum(calls) OVER ranks, 0) AS call_gap,
       (abs(round(call_gap, 11)) > 10) IS TRUE AS alert
FROM weeks
WINDOW ranks AS (PARTITION BY rank_date, segment_key)

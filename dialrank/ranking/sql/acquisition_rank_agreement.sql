-- uses: segment_ranks, course_segments
WITH counted AS (
    SELECT *,
           (SELECT count(*)
            FROM fact_acquisitions AS fact
            JOIN course_segments AS course USING (semester_key)
            WHERE fact.rep_id = ranks.rep_id
              AND fact.language_id = ranks.language_id
              AND course.segment_key = ranks.segment_key
              AND ranks.snapshot_date - CAST(fact.activity_ts AS DATE) BETWEEN 0 AND 70) AS acquired
    FROM segment_ranks AS ranks
    WHERE n_calls > 0
), positioned AS (
    SELECT *,
           (sum(n_calls) OVER (peers ORDER BY acquired * 1000000000000 // n_calls, acquired, rep_id)
            - n_calls / 2) / sum(n_calls) OVER peers AS volume_position
    FROM counted
    WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id)
), crossed AS (
    SELECT segment_key, rank_calls, CAST(ceil(4 * volume_position) AS INTEGER) AS rank_acq,
           count(*) AS n_rows,
           CAST(sum(n_calls) AS BIGINT) AS n_calls,
           CAST(sum(acquired) AS BIGINT) AS n_acq
    FROM positioned
    GROUP BY ALL
)
SELECT *, 100 * n_calls / sum(n_calls) OVER (PARTITION BY segment_key) AS call_share
FROM crossed

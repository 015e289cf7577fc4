-- uses: snapshot_sundays
WITH listings AS (
    SELECT DISTINCT snapshot_date AS rank_date, rep_id, true AS listed
    FROM roster
    JOIN snapshot_sundays USING (snapshot_date)
), callers AS (
    SELECT CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS rank_date, rep_id,
           coalesce(sum(call_counter), 0) AS dialled
    FROM fact_calls
    WHERE CAST(activity_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-25'
    GROUP BY ALL
)
SELECT rank_date,
       count(listed) AS n_listed,
       count(dialled) AS n_calling,
       count(*) - count(dialled) AS n_idle,
       count(*) - count(listed) AS n_unlisted,
       CAST(coalesce(sum(dialled), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(dialled) FILTER (listed IS NULL), 0) AS BIGINT) AS unlisted_calls,
       100 * unlisted_calls / nullif(calls, 0) AS unlisted_call_share
FROM listings
FULL JOIN callers USING (rank_date, rep_id)
WHERE rep_id IS NOT NULL
GROUP BY rank_date

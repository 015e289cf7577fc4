-- uses: allocation_buckets
WITH targets AS (
    SELECT segment_key, CAST(sum(calls) AS BIGINT) AS all_calls,
           unnest(['exploit', 'develop', 'explore']) AS bucket_name, unnest([70, 20, 10]) AS target_share
    FROM allocation_buckets
    GROUP BY segment_key
), filled AS (
    SELECT segment_key, bucket_name, all_calls, target_share,
           count(rep_id) AS n_reps, CAST(coalesce(sum(calls), 0) AS BIGINT) AS calls
    FROM targets
    LEFT JOIN allocation_buckets USING (segment_key, bucket_name)
    GROUP BY ALL
)
SELECT segment_key, bucket_name, n_reps, calls,
       100 * calls / nullif(all_calls, 0) AS actual_share,
       target_share,
       CAST(all_calls * target_share * 0.01 AS DECIMAL(18, 2)) AS target_calls,
       CAST(target_calls - calls AS DECIMAL(18, 2)) AS calls_to_move
FROM filled

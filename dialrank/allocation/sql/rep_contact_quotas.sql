-- uses: allocation_buckets, segment_ranks
WITH reps AS (
    SELECT segment_key, rep_id, bucket_name, CAST(sum(n_contacted) AS BIGINT) AS n_contacted
    FROM allocation_buckets
    JOIN segment_ranks USING (segment_key, rep_id)
    WHERE snapshot_date = DATE '2024-06-23'
    GROUP BY ALL
), sized AS (
    SELECT *,
           CAST(sum(n_contacted) OVER (PARTITION BY segment_key)
                * CASE bucket_name WHEN 'exploit' THEN 0.7 WHEN 'develop' THEN 0.2 ELSE 0.1 END
                AS DECIMAL(18, 2)) AS bucket_contacts,
           count(*) OVER bucket AS n_reps,
           sum(n_contacted) OVER bucket AS had
    FROM reps
    WINDOW bucket AS (PARTITION BY segment_key, bucket_name)
)
SELECT * EXCLUDE (n_reps, had),
       bucket_contacts >= 30 * n_reps AS floor_met,
       CASE WHEN floor_met AND had > 0 THEN 30 + (bucket_contacts - 30 * n_reps) * (n_contacted / had)
            ELSE bucket_contacts / n_reps END AS target_contacts
FROM sized

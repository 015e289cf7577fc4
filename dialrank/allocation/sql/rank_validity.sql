-- uses: segment_rank_report
WITH side_by_side AS (
    SELECT basis, segment, metric,
           max(figure) FILTER (rank_label = 'R1') AS r1,
           max(figure) FILTER (rank_label = 'R2') AS r2,
           max(figure) FILTER (rank_label = 'R3') AS r3,
           max(figure) FILTER (rank_label = 'R4') AS r4
    FROM segment_rank_report
    UNPIVOT INCLUDE NULLS (
        figure FOR metric
        IN (revenue_per_call, revenue_per_contact, orders_per_100_calls, acq_per_100_calls)
    )
    GROUP BY ALL
)
SELECT *,
       (r1 < r2 AND r2 < r3 AND r3 < r4) IS TRUE AS is_monotonic,
       CASE greatest(r1, r2, r3, r4)
           WHEN r1 THEN 'R1' WHEN r2 THEN 'R2' WHEN r3 THEN 'R3' WHEN r4 THEN 'R4'
       END AS best_rank,
       r4 / nullif(r1, 0) AS top_multiple
FROM side_by_side

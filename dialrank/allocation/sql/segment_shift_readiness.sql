-- uses: every_call_rank
WITH tiers AS (
    SELECT segment, greatest(rank_calls, 2) AS tier,
           min(calls) AS least_calls, min(contacted) AS least_contacted,
           sum(calls) AS tier_calls, sum(revenue) AS tier_revenue,
           if(sum(calls) > 0, 100 * sum(revenue) / sum(calls), NULL) AS per_call,
           if(sum(contacted) > 0, 100 * sum(revenue) / sum(contacted), NULL) AS per_contact
    FROM every_call_rank
    GROUP BY ALL
), segments AS (
    SELECT segment,
           min(least_calls) AS min_calls,
           min(least_contacted) AS min_contacted,
           list(per_call ORDER BY tier) AS a,
           list(per_contact ORDER BY tier) AS b,
           100 * sum(tier_revenue) FILTER (tier = 4) / nullif(sum(tier_revenue), 0)
               - 100 * sum(tier_calls) FILTER (tier = 4) / nullif(sum(tier_calls), 0) AS r4_gap
    FROM tiers
    GROUP BY segment
), decided AS (
    SELECT segment, min_calls, min_contacted,
           (a[1] < a[2] AND a[2] < a[3]) IS TRUE AS per_call_rises,
           (b[1] < b[2] AND b[2] < b[3]) IS TRUE AS per_contact_rises,
           CASE WHEN min_calls < 1000 OR min_contacted < 100 THEN 'too_small'
                WHEN per_call_rises AND per_contact_rises THEN 'shift'
                ELSE 'investigate' END AS decision,
           r4_gap
    FROM segments
)
SELECT *,
       CAST(CASE WHEN decision = 'shift' THEN row_number() OVER (
           PARTITION BY decision ORDER BY round(r4_gap, 11) DESC NULLS LAST, segment
       ) END AS INTEGER) AS shift_priority
FROM decided

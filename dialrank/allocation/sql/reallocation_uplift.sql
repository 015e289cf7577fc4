-- uses: call_rank_totals
WITH ranks AS (
    SELECT *, sum(calls) OVER (PARTITION BY segment) AS all_calls FROM call_rank_totals
)
SELECT segment, scenario,
       least(
           CASE scenario WHEN 'ten_points' THEN weak.all_calls / 10 WHEN 'fixed_700' THEN 700 END,
           weak.calls
       ) AS calls_moved,
       weak.revenue / weak.calls AS r1_revenue_per_call,
       strong.revenue / strong.calls AS r4_revenue_per_call,
       calls_moved * (r4_revenue_per_call - r1_revenue_per_call) AS uplift
FROM (SELECT *, unnest(['ten_points', 'fixed_700', 'all_r1']) AS scenario FROM ranks) AS weak
JOIN ranks AS strong USING (segment)
WHERE weak.rank_calls = 1 AND weak.calls > 0 AND strong.rank_calls = 4 AND strong.calls > 0

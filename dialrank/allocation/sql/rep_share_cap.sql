-- uses: rep_scorecard
SELECT segment, rep_id, calls, confidence, revenue_lift,
       100 * calls / nullif(all_calls, 0) AS call_share,
       (confidence = 'High' AND round(revenue_lift, 11) >= 50) IS TRUE AS exempt,
       (call_share > 15 AND NOT exempt) IS TRUE AS over_cap,
       CAST(if(over_cap, calls - 15 * all_calls / 100, 0) AS DOUBLE) AS excess_calls
FROM (SELECT *, sum(calls) OVER (PARTITION BY segment) AS all_calls FROM rep_scorecard)

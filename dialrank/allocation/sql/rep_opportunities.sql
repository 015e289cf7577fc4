-- uses: rep_scorecard
SELECT segment, rep_id, rep,
       CASE WHEN round(revenue_lift, 11) > 20 AND calls < median_calls THEN 'high_potential'
            WHEN round(revenue_lift, 11) < -20 AND calls > median_calls THEN 'over_exposed'
       END AS opportunity,
       calls, median_calls, revenue_per_call, revenue_lift
FROM (SELECT *, median(calls) OVER (PARTITION BY segment) AS median_calls FROM rep_scorecard)
WHERE confidence = 'High' AND opportunity IS NOT NULL

-- uses: rep_scorecard
SELECT segment, list_name,
       CAST(row_number() OVER (
           PARTITION BY segment, list_name
           ORDER BY if(list_name = 'best', -100, 100) * revenue / calls, rep_id
       ) AS INTEGER) AS place,
       rep_id, rep, calls, revenue_per_call, avg_rank_calls
FROM (SELECT *, unnest(['best', 'worst']) AS list_name FROM rep_scorecard)
WHERE confidence = 'High'
QUALIFY place <= 3

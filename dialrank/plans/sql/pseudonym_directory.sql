SELECT *,
       count(*) OVER namesakes AS n_sharing,
       n_sharing > 1 AS collides,
       min(rep_id) OVER namesakes AS lowest_rep_id
FROM (
    SELECT rep_id, rep_name, 'Rep-' || upper(left(md5(CAST(rep_id AS VARCHAR)), 6)) AS rep FROM dim_rep
)
WINDOW namesakes AS (PARTITION BY rep)

-- The elasticity is found by bisection.
-- uses: report_rows, reallocation_uplift
WITH RECURSIVE weeks AS (
    SELECT segment, rep_id, ln(sum(calls)) AS x, CAST(greatest(sum(revenue), 0) AS DOUBLE) AS y
    FROM report_rows
    GROUP BY segment, rep_id, rank_date
    HAVING sum(calls) > 0
    WINDOW rep AS (PARTITION BY segment, rep_id)
    QUALIFY max(y) OVER rep > 0 AND min(x) OVER rep < max(x) OVER rep
), sizes AS (
    SELECT segment, count(DISTINCT rep_id) AS n_reps, count(*) AS n_weeks FROM weeks GROUP BY segment
), bisection (segment, b, stride) AS (
    SELECT segment, CAST(0 AS DOUBLE), CAST(2.5 AS DOUBLE) FROM sizes WHERE n_reps >= 5
    UNION ALL
    SELECT segment, b + stride * sign(sum(score)), stride / 2
    FROM (
        SELECT segment, b, stride, sum(x * y) - sum(y) * sum(x * exp(b * x)) / sum(exp(b * x)) AS score
        FROM bisection JOIN weeks USING (segment)
        WHERE stride > 1e-14
        GROUP BY segment, b, stride, rep_id
    )
    GROUP BY segment, b, stride
), fitted AS (
    SELECT *, sum(y) OVER rep * exp(b * x) / sum(exp(b * x)) OVER rep AS fit,
           sum(x * exp(b * x)) OVER rep / sum(exp(b * x)) OVER rep AS mean_x
    FROM bisection JOIN weeks USING (segment)
    WHERE stride <= 1e-14 AND abs(b) < 5 - 1e-12
    WINDOW rep AS (PARTITION BY segment, rep_id)
), estimates AS (
    SELECT segment, b AS elasticity, sqrt(sum(score * score)) / sum(steepness) AS std_error
    FROM (
        SELECT segment, b, sum((y - fit) * x) AS score, sum(fit * (x - mean_x) ** 2) AS steepness
        FROM fitted
        GROUP BY segment, b, rep_id
    )
    GROUP BY segment, b
)
SELECT segment, coalesce(n_reps, 0) AS n_reps, coalesce(n_weeks, 0) AS n_weeks, elasticity, std_error,
       uplift AS flat_uplift, elasticity * uplift AS marginal_uplift
FROM (SELECT DISTINCT segment FROM report_rows)
LEFT JOIN sizes USING (segment)
LEFT JOIN estimates USING (segment)
LEFT JOIN (SELECT * FROM reallocation_uplift WHERE scenario = 'ten_points') USING (segment)

-- Every finished trial's figures but the p-value, which takes random draws.
-- uses: trial_rows, trial_arm_assignment
WITH earned AS (
    SELECT period_start, segment, rep_id, sum(revenue) AS revenue FROM trial_rows GROUP BY ALL
), outcomes AS (
    SELECT *, arm = 'experiment' AS treated, coalesce(revenue, 0) AS outcome
    FROM trial_arm_assignment
    LEFT JOIN earned USING (period_start, segment, rep_id)
    WHERE period_start + 13 <= (SELECT max(activity_date) FROM kpi_export)
), strata AS (
    SELECT period_start, segment,
           count(*) FILTER (treated) AS e,
           count(*) FILTER (NOT treated) AS c,
           sum(if(treated, outcome, 0)) AS experiment_sum,
           sum(if(treated, 0, outcome)) AS control_sum,
           nullif(e * c / (e + c), 0) AS weight,
           var_samp(outcome) AS spread
    FROM outcomes
    GROUP BY period_start, segment, rank_calls
)
SELECT period_start, segment,
       CAST(sum(e) AS BIGINT) AS experiment_reps,
       CAST(sum(c) AS BIGINT) AS control_reps,
       CAST(sum(experiment_sum) AS DECIMAL(18, 2)) AS experiment_revenue,
       CAST(sum(control_sum) AS DECIMAL(18, 2)) AS control_revenue,
       sum(weight * (experiment_sum / e - control_sum / c)) / sum(weight) AS effect,
       sqrt(sum(weight * spread)) / sum(weight) AS chance_sd
FROM strata
GROUP BY period_start, segment

SELECT count(*) AS n_rows,
       min(activity_date) AS date_min,
       max(activity_date) AS date_max,
       count(DISTINCT rep_id) AS n_reps,
       count(DISTINCT segment) AS n_segments,
       count(DISTINCT language_name) AS n_languages,
       count(*) - count(segment) AS n_null_segment,
       count(*) - count(language_name) AS n_null_language,
       100 * n_null_segment / nullif(n_rows, 0) AS null_segment_percent,
       count(*) - count(rank_calls) AS n_null_rank_calls,
       count(*) - count(rank_contacted) AS n_null_rank_contacted,
       count(*) FILTER (rank_calls = -1) AS n_unranked_calls,
       count(*) FILTER (rank_contacted = -1) AS n_unranked_contacted
FROM kpi_export

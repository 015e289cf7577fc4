-- The rows of the daily KPI view, still with their segment key and language id.
-- uses: daily_activity_totals, rank_history
SELECT totals.*, category AS segment, language_name, rep_name, rank_contacted, rank_calls
FROM daily_activity_totals AS totals
JOIN dim_semester ON semester_key = segment_key
JOIN dim_language USING (language_id)
JOIN dim_rep USING (rep_id)
JOIN (SELECT DISTINCT rep_id, snapshot_date AS rank_date FROM roster) USING (rep_id, rank_date)
LEFT JOIN (SELECT *, snapshot_date AS rank_date FROM rank_history)
    USING (rep_id, language_id, segment_key, rank_date)

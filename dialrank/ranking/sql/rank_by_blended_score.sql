-- uses: rank_by_revenue
WITH compared AS (
    SELECT *,
           sum(n_reg) OVER peers / nullif(sum(n_calls) OVER peers, 0) AS peer_orders,
           sum(revenue) OVER peers / nullif(sum(n_calls) OVER peers, 0) AS peer_revenue
    FROM rank_by_revenue
    WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id)
), scored AS (
    SELECT *,
           0.5 * if(n_calls > 0 AND peer_orders > 0, n_reg / n_calls / peer_orders, 0)
           + 0.5 * if(n_calls > 0 AND peer_revenue > 0, revenue / n_calls / peer_revenue, 0)
               AS blended_score
    FROM compared
), positioned AS (
    SELECT *,
           (sum(n_calls) OVER (peers ORDER BY round(blended_score, 9), n_reg, rep_id) - n_calls / 2)
               / sum(n_calls) OVER peers AS volume_position
    FROM scored
    WINDOW peers AS (PARTITION BY snapshot_date, segment_key, language_id)
)
SELECT snapshot_date, rep_id, segment_key, language_id, blended_score, rank_calls,
       CAST(if(n_calls > 0, ceil(4 * volume_position), -1) AS INTEGER) AS rank_blended
FROM positioned

-- uses: rep_scorecard
SELECT segment, rep, calls, contacted, orders, acquisitions, revenue,
       round_even(avg_rank_calls * 1000, 0) / 1000 AS avg_rank_calls,
       round_even(avg_rank_contacted * 1000, 0) / 1000 AS avg_rank_contacted,
       round_even(revenue_per_call * 1000, 0) / 1000 AS revenue_per_call,
       round_even(revenue_per_contact * 1000, 0) / 1000 AS revenue_per_contact,
       round_even(orders_per_100_calls * 1000, 0) / 1000 AS orders_per_100_calls,
       round_even(orders_per_100_contacts * 1000, 0) / 1000 AS orders_per_100_contacts,
       round_even(acq_per_100_calls * 1000, 0) / 1000 AS acq_per_100_calls,
       confidence,
       round_even(baseline_revenue_per_call * 1000, 0) / 1000 AS baseline_revenue_per_call,
       round_even(baseline_orders_per_100_calls * 1000, 0) / 1000 AS baseline_orders_per_100_calls,
       round_even(revenue_lift * 1000, 0) / 1000 AS revenue_lift,
       round_even(order_lift * 1000, 0) / 1000 AS order_lift
FROM rep_scorecard

-- uses: feasible_candidates
SELECT portfolio_id, candidate_id, expected_return, volatility,
       expected_return / nullif(volatility, 0) AS sharpe_ratio, max_drawdown,
       NOT EXISTS (
           FROM feasible_candidates AS rival
           WHERE rival.portfolio_id = own.portfolio_id
             AND rival.total_profit >= own.total_profit AND rival.swing <= own.swing
             AND (rival.total_profit > own.total_profit OR rival.swing < own.swing)
       ) AS on_frontier
FROM feasible_candidates AS own

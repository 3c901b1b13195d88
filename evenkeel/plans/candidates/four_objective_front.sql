-- uses: feasible_candidates
SELECT portfolio_id, candidate_id, total_profit, linearity_r2, volatility, max_drawdown
FROM feasible_candidates AS own
WHERE NOT EXISTS (
    FROM feasible_candidates AS rival
    WHERE rival.portfolio_id = own.portfolio_id
      AND rival.total_profit >= own.total_profit AND rival.straightness >= own.straightness
      AND rival.swing <= own.swing AND rival.max_drawdown <= own.max_drawdown
      AND (rival.total_profit > own.total_profit OR rival.straightness > own.straightness
           OR rival.swing < own.swing OR rival.max_drawdown < own.max_drawdown)
)

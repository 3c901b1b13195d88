-- uses: measures_by_budget
SELECT portfolio_id, candidate_id, total_profit, linearity_r2, is_feasible,
       CASE WHEN is_feasible THEN -CAST(total_profit AS DOUBLE) ELSE 1e12 END AS profit_objective,
       CASE WHEN is_feasible THEN 1 - linearity_r2 ELSE 1e12 END AS linearity_objective
FROM measures_by_budget
WHERE budget = 21

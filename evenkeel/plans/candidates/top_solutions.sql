-- uses: pareto_front
SELECT portfolio_id,
       CAST(row_number() OVER (front ORDER BY round(linearity_r2, 9) DESC, candidate_id) AS INT) AS solution_rank,
       candidate_id, total_profit, linearity_r2, max(total_profit) OVER front - total_profit AS profit_given_up
FROM pareto_front
WINDOW front AS (PARTITION BY portfolio_id)
QUALIFY solution_rank <= 5

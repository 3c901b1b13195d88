-- uses: measures_by_budget
WITH counts AS (
    SELECT portfolio_id, budget, count(*) FILTER (is_feasible) AS n_feasible
    FROM measures_by_budget
    GROUP BY portfolio_id, budget
), best AS (
    SELECT DISTINCT ON (portfolio_id, budget) *
    FROM measures_by_budget
    WHERE is_feasible
    ORDER BY round(linearity_r2, 9) DESC, total_profit DESC, candidate_id
)
SELECT counts.*, candidate_id AS best_candidate_id, total_profit, linearity_r2, strategies_used
FROM counts LEFT JOIN best USING (portfolio_id, budget)

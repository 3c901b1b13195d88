-- uses: top_solutions, integer_lots, trading_days
WITH best AS (SELECT * FROM top_solutions WHERE solution_rank = 1),
names AS (
    SELECT portfolio_id, strategy FROM integer_lots JOIN best USING (portfolio_id, candidate_id)
    UNION SELECT portfolio_id, strategy FROM trading_days
)
SELECT portfolio_id, strategy, coalesce(lots, 0) AS lots, candidate_id, total_profit, linearity_r2
FROM names JOIN best USING (portfolio_id) LEFT JOIN integer_lots USING (portfolio_id, candidate_id, strategy)

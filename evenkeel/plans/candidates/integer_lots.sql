-- uses: lots_by_budget
SELECT portfolio_id, candidate_id, strategy, lots FROM lots_by_budget WHERE budget = 21

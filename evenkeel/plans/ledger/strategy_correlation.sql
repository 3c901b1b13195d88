-- uses: returns_matrix, held_weights
WITH active AS (SELECT * FROM returns_matrix JOIN held_weights USING (portfolio_id, strategy) WHERE weight > 1e-3)
SELECT portfolio_id, a.strategy AS strategy_a, b.strategy AS strategy_b, CAST(count(*) AS INT) AS n_days,
       CASE WHEN min(a.pnl) < max(a.pnl) AND min(b.pnl) < max(b.pnl) THEN corr(a.pnl, b.pnl) END AS correlation
FROM active AS a JOIN active AS b USING (portfolio_id, t)
GROUP BY portfolio_id, a.strategy, b.strategy

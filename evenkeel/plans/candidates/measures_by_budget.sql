-- uses: lots_by_budget, returns_matrix, trading_days
WITH proposals AS (
    SELECT portfolio_id, candidate_id, budget, CAST(count(*) FILTER (lots > 0) AS INT) AS strategies_used
    FROM lots_by_budget
    GROUP BY portfolio_id, candidate_id, budget
), earnings AS (
    SELECT portfolio_id, candidate_id, budget, trade_day, sum(lots * pnl) AS earned
    FROM lots_by_budget JOIN trading_days USING (portfolio_id, strategy)
    GROUP BY portfolio_id, candidate_id, budget, trade_day
), curves AS (
    SELECT portfolio_id, candidate_id, budget, strategies_used, t,
           CASE WHEN strategies_used > 0 THEN coalesce(earned, 0) END AS pnl,
           sum(pnl) OVER (PARTITION BY portfolio_id, candidate_id, budget ORDER BY t) AS equity
    FROM proposals
    LEFT JOIN (SELECT DISTINCT portfolio_id, trade_day, t FROM returns_matrix) USING (portfolio_id)
    LEFT JOIN earnings USING (portfolio_id, candidate_id, budget, trade_day)
), peaks AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY portfolio_id, candidate_id, budget ORDER BY t), 0) AS peak
    FROM curves
)
SELECT portfolio_id, candidate_id, budget, strategies_used, sum(pnl) AS total_profit,
       CASE WHEN count(t) < 2 THEN NULL WHEN min(equity) = max(equity) THEN 1 ELSE regr_r2(equity, t) END AS linearity_r2,
       coalesce(total_profit > 0 AND linearity_r2 IS NOT NULL, false) AS is_feasible,
       avg(pnl) AS expected_return,
       CASE WHEN min(pnl) = max(pnl) THEN 0 ELSE stddev_samp(pnl) END AS volatility,
       max(peak - equity) AS max_drawdown
FROM peaks
GROUP BY portfolio_id, candidate_id, budget, strategies_used

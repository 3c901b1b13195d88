-- uses: equity_curve, equity_linearity, trading_days
WITH falls AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY portfolio_id ORDER BY t), 0) - equity AS drawdown FROM equity_curve
), counts AS (
    SELECT portfolio_id, CAST(sum(n_trades) AS BIGINT) AS n_trades FROM trading_days GROUP BY portfolio_id
)
SELECT portfolio_id, max(trade_day) AS last_day, arg_max(equity, t) AS equity, n_trades,
       arg_max(drawdown, t) AS current_drawdown, max(drawdown) AS max_drawdown, linearity_r2
FROM falls JOIN counts USING (portfolio_id) JOIN equity_linearity USING (portfolio_id)
GROUP BY portfolio_id, n_trades, linearity_r2

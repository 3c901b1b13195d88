-- uses: trading_days
WITH spans AS (
    SELECT portfolio_id, strategy,
           CAST(unnest(generate_series(min(trade_day), max(trade_day), INTERVAL 1 DAY)) AS DATE) AS trade_day
    FROM trading_days
    GROUP BY portfolio_id, strategy
)
SELECT portfolio_id, strategy, trade_day, coalesce(pnl, 0) AS pnl, coalesce(n_trades, 0) AS n_trades
FROM spans LEFT JOIN trading_days USING (portfolio_id, strategy, trade_day)

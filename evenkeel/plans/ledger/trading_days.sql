SELECT portfolio_id, strategy, CAST(opened_at AS DATE) AS trade_day, coalesce(sum(pnl), 0) AS pnl,
       count(*) AS n_trades, max(received_at) AS last_received_at
FROM trades
WHERE strategy IS NOT NULL AND opened_at IS NOT NULL
GROUP BY portfolio_id, strategy, trade_day

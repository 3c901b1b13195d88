-- uses: daily_pnl
WITH calendar AS (
    SELECT DISTINCT portfolio_id, trade_day, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY trade_day) AS place
    FROM daily_pnl
)
SELECT portfolio_id, strategy, trade_day, CAST(place - 1 AS INT) AS t, coalesce(pnl, 0) AS pnl,
       n_trades IS NOT NULL AS in_span
FROM calendar
JOIN (SELECT DISTINCT portfolio_id, strategy FROM daily_pnl) USING (portfolio_id)
LEFT JOIN daily_pnl USING (portfolio_id, strategy, trade_day)

-- uses: equity_curve
SELECT portfolio_id, trade_day, regr_slope(equity, t) OVER period AS slope,
       CASE WHEN bool_and(pnl = 0) OVER (PARTITION BY portfolio_id ORDER BY t ROWS 88 PRECEDING) THEN 1
            ELSE regr_r2(equity, t) OVER period END AS linearity_r2,
       sum(pnl) OVER period AS period_profit
FROM equity_curve
WINDOW period AS (PARTITION BY portfolio_id ORDER BY t ROWS 89 PRECEDING)
QUALIFY t >= 89

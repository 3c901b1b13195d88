-- uses: equity_curve
SELECT portfolio_id, CAST(count(*) AS INT) AS n_days, arg_max(equity, t) AS total_profit,
       CASE WHEN n_days > 1 THEN regr_slope(equity, t) END AS slope,
       CASE WHEN n_days > 1 THEN regr_intercept(equity, t) END AS intercept,
       avg(residual * residual) AS mse,
       CASE WHEN n_days = 1 THEN NULL WHEN min(equity) = max(equity) THEN 1 ELSE regr_r2(equity, t) END AS linearity_r2,
       CASE WHEN n_days = 1 THEN 0 WHEN slope > 0 THEN mse / (slope + 1e-6) ELSE mse * 1e12 END
           + CASE WHEN total_profit <= arg_min(equity, t) THEN 1e12 ELSE 0 END AS score
FROM equity_curve
GROUP BY portfolio_id

-- uses: returns_matrix, held_weights
WITH days AS (
    SELECT portfolio_id, trade_day, t, fsum(coalesce(weight, 0) * pnl) AS pnl
    FROM returns_matrix LEFT JOIN held_weights USING (portfolio_id, strategy)
    GROUP BY portfolio_id, trade_day, t
), curves AS (
    SELECT *, sum(pnl) OVER (PARTITION BY portfolio_id ORDER BY t) AS equity FROM days
), lines AS (
    SELECT portfolio_id, regr_slope(equity, t) AS slope, regr_intercept(equity, t) AS intercept
    FROM curves
    GROUP BY portfolio_id
    HAVING count(*) > 1
)
SELECT curves.*, intercept + slope * t AS trend, equity - trend AS residual
FROM curves LEFT JOIN lines USING (portfolio_id)

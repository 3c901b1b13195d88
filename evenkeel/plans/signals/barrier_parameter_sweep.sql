-- uses: numbered_closes
WITH bars AS (
    SELECT symbol, close_price,
           list(close_price) OVER (PARTITION BY symbol ORDER BY n ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS ahead
    FROM numbered_closes
), settings AS (
    SELECT *, unnest([3, 7, 14, 30]) AS horizon
    FROM (SELECT *, unnest([2, 4]) AS loss_pct FROM (SELECT *, unnest([3, 5, 10]) AS profit_pct FROM bars))
), touched AS (
    SELECT *, close_price * (1 + profit_pct / 1e2) AS top, close_price * (1 - loss_pct / 1e2) AS bottom,
           list_position([later >= top OR later <= bottom FOR later IN ahead[:horizon]], true) AS step
    FROM settings
)
SELECT symbol, profit_pct, loss_pct, horizon,
       count(*) FILTER (ahead[step] >= top) AS n_profit,
       count(*) FILTER (ahead[step] < top) AS n_loss,
       count(*) - count(step) AS n_timeout,
       avg(step) AS mean_bars_to_touch
FROM touched
GROUP BY symbol, profit_pct, loss_pct, horizon

-- uses: daily_pnl
WITH curves AS (
    SELECT *, sum(pnl) OVER (PARTITION BY portfolio_id, strategy ORDER BY trade_day) AS equity,
           max(trade_day) OVER (PARTITION BY portfolio_id, strategy) AS last_day
    FROM daily_pnl
), under_water AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY portfolio_id, strategy ORDER BY trade_day), 0) AS peak_equity
    FROM curves
    QUALIFY equity < peak_equity
), runs AS (
    SELECT *, trade_day - CAST(row_number() OVER (PARTITION BY portfolio_id, strategy ORDER BY trade_day) AS INT) AS run
    FROM under_water
)
SELECT portfolio_id, strategy, min(trade_day) AS start_day, CAST(count(*) AS INT) AS n_days, peak_equity,
       peak_equity - min(equity) AS depth,
       first(trade_day ORDER BY equity, trade_day) AS trough_day,
       CASE WHEN max(trade_day) < last_day THEN max(trade_day) + 1 END AS recovery_day
FROM runs
GROUP BY portfolio_id, strategy, run, peak_equity, last_day

-- uses: returns_matrix, trading_days
WITH curves AS (
    SELECT *, sum(pnl) OVER (PARTITION BY portfolio_id, strategy ORDER BY t) AS equity FROM returns_matrix
), measured AS (
    SELECT portfolio_id, strategy, CAST(sum(n_trades) AS BIGINT) AS n_trades, arg_max(equity, t) AS total_profit,
           CASE WHEN count(*) > 1 THEN regr_slope(equity, t) END AS slope,
           CASE WHEN count(*) = 1 THEN NULL WHEN min(equity) = max(equity) THEN 1 ELSE regr_r2(equity, t) END
               AS linearity_r2,
           total_profit > 0 AND count(*) > 1 AS is_ranked
    FROM curves LEFT JOIN trading_days USING (portfolio_id, strategy, trade_day)
    GROUP BY portfolio_id, strategy
)
SELECT * EXCLUDE (is_ranked),
       CAST(CASE WHEN is_ranked THEN row_number() OVER (
           PARTITION BY portfolio_id, is_ranked ORDER BY round(linearity_r2, 9) DESC, total_profit DESC, strategy
       ) END AS INT) AS linearity_rank
FROM measured

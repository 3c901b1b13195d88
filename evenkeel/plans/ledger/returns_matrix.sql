-- uses: trading_days
WITH calendar AS (
    SELECT portfolio_id, min(trade_day) AS first_day,
           CAST(unnest(generate_series(min(trade_day), max(trade_day), INTERVAL 1 DAY)) AS DATE) AS trade_day
    FROM trading_days
    GROUP BY portfolio_id
), names AS (
    SELECT DISTINCT portfolio_id, strategy, dense_rank() OVER (PARTITION BY portfolio_id ORDER BY strategy) AS place
    FROM trading_days
)
SELECT portfolio_id, strategy, trade_day, CAST(trade_day - first_day AS INT) AS t, CAST(place - 1 AS INT) AS column_no,
       coalesce(pnl, 0) AS pnl
FROM calendar JOIN names USING (portfolio_id) LEFT JOIN trading_days USING (portfolio_id, strategy, trade_day)

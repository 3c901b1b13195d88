-- uses: current_bars, bar_features
WITH complete AS (
    SELECT symbol, bar_time, bar.close_price, k, d, features.* EXCLUDE (symbol, bar_time, close_price)
    FROM current_bars AS bar JOIN bar_features AS features USING (symbol, bar_time)
    WHERE COLUMNS(*) IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER bars AS n, count(*) OVER (PARTITION BY symbol) * 4 // 5 AS n_training,
           coalesce(list(close_price) OVER (bars ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), []) AS ahead
    FROM complete
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT * EXCLUDE (n, n_training, ahead),
       coalesce([
           CASE WHEN later >= close_price * 1.05e0 THEN 1 ELSE -1 END
           FOR later IN ahead IF later >= close_price * 1.05e0 OR later <= close_price * 0.96e0
       ][1], 0) AS label,
       len(ahead) = 7 AS horizon_complete,
       n > n_training AS is_test,
       n <= n_training AND n + len(ahead) > n_training AS sees_test
FROM placed

-- uses: current_bars
WITH returns AS (
    SELECT *, close_price / nullif(lag(close_price) OVER bars, 0) AS ratio, k - lag(k, 3) OVER bars AS k_velocity
    FROM current_bars
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
), spans AS (
    SELECT *, ln(CASE WHEN ratio > 0 THEN ratio END) AS log_ret,
           list(close_price) OVER (bars ROWS 199 PRECEDING) AS long_span,
           list(close_price) OVER (bars ROWS 8 PRECEDING) AS short_span,
           list(log_ret) OVER (bars ROWS 19 PRECEDING) AS return_span
    FROM returns
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
), volatile AS (
    SELECT * EXCLUDE (long_span, short_span, return_span),
           CASE WHEN list_count(long_span) = 200
                THEN (close_price - list_avg(long_span)) / nullif(list_stddev_samp(long_span), 0) END AS z_score_200,
           CASE WHEN list_count(short_span) = 9
                THEN (close_price - ma_9) / nullif(list_stddev_samp(short_span), 0) END AS z_score_9,
           CASE WHEN list_count(return_span) = 20 THEN list_stddev_samp(return_span) END AS volatility_20
    FROM spans
)
SELECT symbol, bar_time, close_price, log_ret, z_score_200, z_score_9,
       ma_9 / nullif(ma_20, 0) - 1 AS ma_spread,
       volatility_20,
       CASE WHEN count(volatility_20) OVER regime = 100
            THEN volatility_20 / nullif(avg(volatility_20) OVER regime, 0) END AS vol_ratio,
       (high_price - low_price) / nullif(close_price, 0) AS rel_range,
       k_velocity
FROM volatile
WINDOW regime AS (PARTITION BY symbol ORDER BY bar_time ROWS 99 PRECEDING)

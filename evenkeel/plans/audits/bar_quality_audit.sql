-- uses: current_bars
WITH received AS (
    SELECT symbol, count(*) AS n_rows, count(DISTINCT bar_id) AS n_ids,
           count(DISTINCT bar_id) FILTER (bar_time IS NULL) AS timeless
    FROM price_bars
    GROUP BY symbol
), spaced AS (
    SELECT *, (epoch_us(bar_time) - lag(epoch_us(bar_time)) OVER (PARTITION BY symbol ORDER BY bar_time)) AS gap
    FROM current_bars
)
SELECT symbol, n_rows, n_rows - n_ids AS redelivered, timeless,
       count(bar_time) AS n_bars,
       n_ids - timeless - count(bar_time) AS superseded,
       count(bar_time) FILTER (close_price IS NULL OR close_price <= 0) AS bad_close,
       count(bar_time) FILTER (high_price < low_price) AS inverted,
       count(bar_time) FILTER (list_count([open_price, high_price, low_price, close_price, ma_9, ma_20, k, d]) < 8)
           AS incomplete,
       max(gap) // 1000000 AS longest_gap_seconds,
       count(bar_time) >= 200 AS has_warm_up
FROM received LEFT JOIN spaced USING (symbol)
GROUP BY symbol, n_rows, n_ids, timeless

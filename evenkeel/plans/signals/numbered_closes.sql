-- uses: current_bars
SELECT symbol, bar_time, close_price, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n
FROM current_bars
WHERE close_price IS NOT NULL

SELECT symbol, bar_time, bar_id, received_at,
       CASE WHEN isfinite(COLUMNS('_price$|^ma_|^k$|^d$')) THEN COLUMNS('_price$|^ma_|^k$|^d$') END
FROM price_bars
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id DESC) = 1

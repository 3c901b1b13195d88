-- uses: current_bars
WITH days AS (
    SELECT symbol, bar_time::DATE AS bar_day, count(*) AS n_bars,
           first(open_price ORDER BY bar_time) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY bar_time) AS close_price
    FROM current_bars
    WHERE close_price IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *,
           CASE WHEN count(*) OVER w9 = 9 THEN avg(close_price) OVER w9 END AS ma_9,
           CASE WHEN count(*) OVER w20 = 20 THEN avg(close_price) OVER w20 END AS ma_20,
           CASE WHEN count(*) OVER w200 = 200 THEN avg(close_price) OVER w200 END AS ma_200,
           CASE WHEN count(low_price) OVER w14 = 14 THEN min(low_price) OVER w14 END AS lowest,
           CASE WHEN count(high_price) OVER w14 = 14 THEN max(high_price) OVER w14 END AS highest
    FROM days
    WINDOW w9 AS (PARTITION BY symbol ORDER BY bar_day ROWS 8 PRECEDING),
           w14 AS (PARTITION BY symbol ORDER BY bar_day ROWS 13 PRECEDING),
           w20 AS (PARTITION BY symbol ORDER BY bar_day ROWS 19 PRECEDING),
           w200 AS (PARTITION BY symbol ORDER BY bar_day ROWS 199 PRECEDING)
), oscillator AS (
    SELECT * EXCLUDE (lowest, highest),
           CASE WHEN highest > lowest THEN 100 * (close_price - lowest) / (highest - lowest) END AS k
    FROM spans
)
SELECT *, CASE WHEN count(k) OVER w3 = 3 THEN avg(k) OVER w3 END AS d
FROM oscillator
WINDOW w3 AS (PARTITION BY symbol ORDER BY bar_day ROWS 2 PRECEDING)

-- uses: bar_features
WITH runs AS (
    SELECT *,
           count(*) FILTER (z_score_200 >= -1.5 OR z_score_200 IS NULL) OVER (PARTITION BY symbol ORDER BY bar_time) AS run,
           max(bar_time) OVER (PARTITION BY symbol) AS last_time
    FROM bar_features
)
SELECT symbol, min(bar_time) AS start_time, max(bar_time) AS end_time, count(*) AS n_bars, min(z_score_200) AS min_z,
       first(close_price ORDER BY bar_time) AS entry_close,
       min(close_price) AS lowest_close,
       first(bar_time ORDER BY close_price, bar_time) AS lowest_time,
       max(bar_time) = last_time AS is_open
FROM runs
WHERE z_score_200 < -1.5
GROUP BY symbol, run, last_time

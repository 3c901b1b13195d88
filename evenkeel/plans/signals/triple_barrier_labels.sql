-- uses: numbered_closes
WITH ahead AS (
    SELECT bar.symbol, bar.bar_time, bar.close_price, bar.step, later.bar_time AS later_time,
           CASE WHEN later.close_price >= bar.close_price * 1.05e0 THEN 1
                WHEN later.close_price <= bar.close_price * 0.96e0 THEN -1 END AS touch
    FROM (SELECT *, unnest(range(1, 8)) AS step FROM numbered_closes) AS bar
    LEFT JOIN numbered_closes AS later ON later.symbol = bar.symbol AND later.n = bar.n + bar.step
)
SELECT symbol, bar_time, close_price,
       coalesce(arg_min(touch, step) FILTER (touch IS NOT NULL), 0) AS label,
       CAST(min(step) FILTER (touch IS NOT NULL) AS INT) AS bars_to_touch,
       min(later_time) FILTER (touch IS NOT NULL) AS touch_time,
       count(later_time) = 7 AS horizon_complete
FROM ahead
GROUP BY symbol, bar_time, close_price

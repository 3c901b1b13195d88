-- uses: numbered_closes, triple_barrier_labels
SELECT bar.symbol, bar.bar_time, bar.close_price, label, later.bar_time AS settled_time, later.close_price AS exit_close
FROM triple_barrier_labels
JOIN numbered_closes AS bar USING (symbol, bar_time)
JOIN numbered_closes AS later ON later.symbol = bar.symbol AND later.n = bar.n + coalesce(bars_to_touch, 7)

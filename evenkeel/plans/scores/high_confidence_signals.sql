-- uses: current_scores, triple_barrier_labels
SELECT model_name, symbol, bar_time, prob_profit, close_price, label, bars_to_touch, horizon_complete,
       count(*) OVER (PARTITION BY model_name) AS model_signals
FROM current_scores LEFT JOIN triple_barrier_labels USING (symbol, bar_time)
WHERE prob_profit > 0.6e0

-- uses: current_scores, triple_barrier_labels
SELECT model_name, CAST(bar_time AS DATE) AS signal_day, count(*) AS n_signals,
       count(*) FILTER (label = 1) AS n_wins,
       count(*) FILTER (label = -1) AS n_losses,
       count(*) FILTER (label = 0 AND horizon_complete) AS n_timeouts,
       n_signals - n_wins - n_losses - n_timeouts AS n_pending,
       n_wins / nullif(n_signals - n_pending, 0) AS precision
FROM current_scores LEFT JOIN triple_barrier_labels USING (symbol, bar_time)
WHERE prob_profit > 0.55e0
GROUP BY model_name, signal_day

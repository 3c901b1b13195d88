-- uses: current_scores, triple_barrier_labels
SELECT current_scores.*, label, [prob_loss, prob_timeout, prob_profit] AS chances,
       list_position(chances, list_max(chances)) - 2 AS prediction
FROM current_scores JOIN triple_barrier_labels USING (symbol, bar_time)

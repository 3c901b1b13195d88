SELECT model_name, symbol, bar_time, prob_loss, prob_timeout, prob_profit
FROM signal_scores
QUALIFY row_number() OVER (PARTITION BY model_name, symbol, bar_time ORDER BY score_id DESC) = 1
    AND prob_loss BETWEEN 0 AND 1 AND prob_timeout BETWEEN 0 AND 1 AND prob_profit BETWEEN 0 AND 1

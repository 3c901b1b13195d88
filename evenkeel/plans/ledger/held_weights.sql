SELECT portfolio_id, strategy, CASE WHEN isfinite(weight) THEN weight ELSE 0 END AS weight
FROM strategy_weights
QUALIFY weight_id = max(weight_id) OVER (PARTITION BY portfolio_id, strategy)

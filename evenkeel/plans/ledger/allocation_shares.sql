-- uses: held_weights
SELECT portfolio_id, strategy, weight, sum(weight) OVER (PARTITION BY portfolio_id) AS total_weight,
       100 * weight / total_weight AS share_pct,
       CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY weight DESC, strategy) AS INT) AS weight_rank,
       weight > 1e-2 AS is_reported
FROM held_weights
WHERE weight > 1e-3

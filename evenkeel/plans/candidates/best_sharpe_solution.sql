SELECT portfolio_id, point_id, volatility, expected_return, sharpe_ratio,
       count(*) OVER (PARTITION BY portfolio_id) AS n_points,
       count(*) OVER (PARTITION BY portfolio_id, sharpe_ratio) AS n_tied
FROM frontier_points
WHERE NOT isnan(sharpe_ratio)
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY sharpe_ratio DESC, point_id) = 1

-- uses: returns_matrix, held_weights, equity_linearity
WITH weighted AS (
    SELECT portfolio_id, strategy, t, weight, coalesce(weight, 0) * pnl AS earned
    FROM returns_matrix LEFT JOIN held_weights USING (portfolio_id, strategy)
), days AS (
    SELECT portfolio_id, own.strategy, t, own.earned,
           fsum(CASE WHEN other.strategy <> own.strategy THEN other.earned ELSE 0 END) AS rest
    FROM weighted AS own JOIN weighted AS other USING (portfolio_id, t)
    WHERE own.weight > 1e-3
    GROUP BY portfolio_id, own.strategy, t, own.earned
), curves AS (
    SELECT *, sum(rest) OVER (PARTITION BY portfolio_id, strategy ORDER BY t) AS equity FROM days
)
SELECT portfolio_id, strategy, linearity_r2,
       CASE WHEN count(*) = 1 THEN NULL WHEN min(equity) = max(equity) THEN 1 ELSE regr_r2(equity, t) END AS r2_without,
       fsum(earned) AS profit_added, fsum(rest) AS profit_without
FROM curves JOIN equity_linearity USING (portfolio_id)
GROUP BY portfolio_id, strategy, linearity_r2

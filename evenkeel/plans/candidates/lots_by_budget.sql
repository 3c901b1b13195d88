WITH weights AS (
    SELECT portfolio_id, candidate_id, strategy, unnest([5, 10, 21, 25, 50]) AS budget,
           CASE WHEN raw_weight > 0 THEN CAST(raw_weight * 10000 AS BIGINT) ELSE 0 END AS units
    FROM candidate_weights
), shares AS (
    SELECT *, nullif(sum(units) OVER (PARTITION BY portfolio_id, candidate_id, budget), 0) AS total FROM weights
)
SELECT portfolio_id, candidate_id, budget, strategy,
       CAST(units * budget // total + CAST(
           row_number() OVER (candidate ORDER BY units * budget % total DESC, strategy DESC)
           <= sum(units * budget % total) OVER candidate // total
       AS INT) AS INT) AS lots
FROM shares
WINDOW candidate AS (PARTITION BY portfolio_id, candidate_id, budget)

WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY portfolio_id, strategy, opened_at, pnl, instrument, remark, received_at
    ) > 1 AS is_repeat
    FROM trades
)
SELECT portfolio_id,
       count(*) AS n_rows,
       count(*) - count(strategy) AS null_strategy,
       count(*) - count(opened_at) AS null_time,
       count(*) - count(pnl) AS null_pnl,
       count(*) FILTER (strategy IS NOT NULL AND opened_at IS NOT NULL) AS usable_rows,
       count(*) FILTER (epoch_us(received_at) - epoch_us(opened_at) > 48 * 3600e6) AS late_rows,
       count(*) FILTER (is_repeat) AS repeated_rows,
       coalesce(sum(pnl) FILTER (is_repeat), 0) AS repeated_pnl,
       CAST(count(DISTINCT strategy) AS INT) AS n_strategies,
       CAST(count(DISTINCT strategy) - count(DISTINCT lower(trim(strategy, ' '))) AS INT) AS name_clashes
FROM numbered
GROUP BY portfolio_id

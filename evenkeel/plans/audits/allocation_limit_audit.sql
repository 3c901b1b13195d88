-- uses: held_weights, trading_days
WITH traded AS (SELECT DISTINCT portfolio_id, strategy, true AS is_traded FROM trading_days)
SELECT portfolio_id,
       coalesce(sum(weight), 0) AS total_weight,
       CAST(count(*) FILTER (weight > 4.2) AS INT) AS over_cap,
       CAST(count(*) FILTER (weight < 0) AS INT) AS negative_weights,
       CAST(count(*) FILTER (weight <> 0 AND is_traded IS NULL) AS INT) AS untraded,
       CAST(count(*) - count(weight) AS INT) AS unweighted,
       abs(total_weight - 21) <= 1e-4 AND over_cap = 0 AND negative_weights = 0 AND untraded = 0 AS is_valid
FROM held_weights FULL JOIN traded USING (portfolio_id, strategy)
GROUP BY portfolio_id

-- uses: feasible_candidates
SELECT portfolio_id, candidate_id, total_profit, linearity_r2, count(*) OVER (PARTITION BY portfolio_id) AS front_size
FROM feasible_candidates AS own
WHERE NOT EXISTS (
    FROM feasible_candidates AS rival
    WHERE rival.portfolio_id = own.portfolio_id
      AND rival.total_profit >= own.total_profit AND rival.straightness >= own.straightness
      AND (rival.total_profit > own.total_profit OR rival.straightness > own.straightness)
)

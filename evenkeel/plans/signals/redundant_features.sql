-- uses: labelled_features
WITH long_form AS (
    UNPIVOT labelled_features
    ON volatility_20, rel_range, ma_spread, z_score_200, vol_ratio, k, d, z_score_9, k_velocity INTO NAME feature VALUE x
), measured AS (
    SELECT symbol, a.feature AS feature_a, b.feature AS feature_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM long_form AS a JOIN long_form AS b USING (symbol, bar_time)
    WHERE a.feature < b.feature
    GROUP BY a.feature, b.feature, ROLLUP (symbol)
)
SELECT feature_a, feature_b,
       max(correlation) FILTER (symbol IS NULL) AS pooled_correlation,
       count(symbol) FILTER (correlation IS NOT NULL) AS symbols_measured,
       count(symbol) FILTER (abs(correlation) >= 0.95) AS symbols_redundant,
       coalesce(abs(pooled_correlation) >= 0.95, false) AS is_redundant
FROM measured
GROUP BY feature_a, feature_b

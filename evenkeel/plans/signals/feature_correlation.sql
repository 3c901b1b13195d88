-- uses: labelled_features
WITH long_form AS (
    UNPIVOT (SELECT symbol, bar_time, z_score_200, ma_spread, k, d, k_velocity, volatility_20, label FROM labelled_features)
    ON COLUMNS(* EXCLUDE (symbol, bar_time)) INTO NAME feature VALUE x
)
SELECT symbol, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM long_form AS a JOIN long_form AS b USING (symbol, bar_time)
GROUP BY symbol, a.feature, b.feature

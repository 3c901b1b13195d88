-- uses: current_bars, bar_features
SELECT symbol, bar_time, bar_id, bar_features.* EXCLUDE (symbol, bar_time),
       coalesce(z_score_200 < -1.5, false) AS is_oversold
FROM bar_features JOIN current_bars USING (symbol, bar_time)

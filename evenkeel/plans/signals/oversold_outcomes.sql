-- uses: labelled_features
WITH totals AS (
    SELECT symbol, count(*) AS all_rows, nullif(count(*) FILTER (z_score_200 < -1.5), 0) AS all_oversold
    FROM labelled_features
    GROUP BY symbol
)
SELECT symbol, label, count(*) AS n_rows, avg(z_score_200) AS mean_z,
       count(*) FILTER (z_score_200 < -1.5) AS oversold_rows,
       n_rows / all_rows AS label_share,
       oversold_rows / all_oversold AS oversold_share,
       oversold_share / label_share AS lift
FROM labelled_features JOIN totals USING (symbol)
GROUP BY symbol, label, all_rows, all_oversold

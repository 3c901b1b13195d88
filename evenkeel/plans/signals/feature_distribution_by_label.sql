-- uses: labelled_features
WITH quartiles AS (
    SELECT symbol, label, quantile_cont(z_score_200, 0.25) AS q1, median(z_score_200) AS median,
           quantile_cont(z_score_200, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM labelled_features
    GROUP BY symbol, label
)
SELECT symbol, label, count(*) AS n_rows, q1, median, q3,
       least(min(z_score_200) FILTER (z_score_200 >= low_fence), q1) AS whisker_low,
       greatest(max(z_score_200) FILTER (z_score_200 <= high_fence), q3) AS whisker_high,
       count(*) FILTER (z_score_200 < low_fence OR z_score_200 > high_fence) AS n_outliers
FROM labelled_features JOIN quartiles USING (symbol, label)
GROUP BY symbol, label, q1, median, q3

-- uses: labelled_scores
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_bars,
       avg(-ln(greatest(a.chances[label + 2], 1e-15))) AS log_loss_a,
       avg(-ln(greatest(b.chances[label + 2], 1e-15))) AS log_loss_b,
       count(*) FILTER (a.prediction = label) / n_bars AS accuracy_a,
       count(*) FILTER (b.prediction = label) / n_bars AS accuracy_b,
       count(*) FILTER (a.prediction = b.prediction) / n_bars AS agreement
FROM labelled_scores AS a JOIN labelled_scores AS b USING (symbol, bar_time, label)
WHERE a.model_name < b.model_name
GROUP BY a.model_name, b.model_name

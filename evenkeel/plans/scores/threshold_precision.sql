-- uses: labelled_scores
SELECT model_name, threshold_pct, count(*) AS n_signals, count(*) FILTER (label = 1) AS n_wins,
       n_wins / n_signals AS precision, 2 * n_wins > n_signals AS meets_goal
FROM (SELECT *, unnest([35, 40, 45, 50, 55, 60]) AS threshold_pct FROM labelled_scores)
WHERE prob_profit > CAST('0.' || threshold_pct AS DOUBLE)
GROUP BY model_name, threshold_pct

-- uses: labelled_scores
SELECT model_name,
       ['loss', 'timeout', 'profit'][cell // 3 + 1] AS actual,
       ['loss', 'timeout', 'profit'][cell % 3 + 1] AS predicted,
       count(*) FILTER (label = cell // 3 - 1 AND prediction = cell % 3 - 1) AS n_scores,
       n_scores / nullif(count(*) FILTER (prediction = cell % 3 - 1), 0) AS share_of_predicted
FROM (SELECT *, unnest(range(9)) AS cell FROM labelled_scores)
GROUP BY model_name, cell

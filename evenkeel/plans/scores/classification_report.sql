-- uses: labelled_scores
WITH counted AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS correct
    FROM (SELECT *, unnest([-1, 0, 1]) AS class FROM labelled_scores)
    GROUP BY model_name, class
), classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM counted
    WHERE support + predicted > 0
), overall AS (
    SELECT model_name, CAST(sum(support) AS BIGINT) AS n, sum(correct) / sum(support) AS accuracy,
           avg(p) AS macro_p, avg(r) AS macro_r, avg(f1) AS macro_f1,
           weighted_avg(p, support) AS mean_p, weighted_avg(r, support) AS mean_r, weighted_avg(f1, support) AS mean_f1
    FROM classes
    GROUP BY model_name
)
SELECT model_name, CAST(class AS VARCHAR) AS row_name, p AS precision, r AS recall, f1, support FROM classes
UNION ALL SELECT model_name, 'accuracy', accuracy, accuracy, accuracy, n FROM overall
UNION ALL SELECT model_name, 'macro avg', macro_p, macro_r, macro_f1, n FROM overall
UNION ALL SELECT model_name, 'weighted avg', mean_p, mean_r, mean_f1, n FROM overall

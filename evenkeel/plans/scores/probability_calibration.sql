-- uses: labelled_scores
SELECT model_name, outcome, CAST(least(floor(chance * 10), 9) AS INT) AS bin_no, count(*) AS n_scores,
       avg(chance) AS mean_probability, count(*) FILTER (label = class) / count(*) AS observed_share
FROM (
    SELECT *, unnest(['loss', 'timeout', 'profit']) AS outcome, unnest(chances) AS chance, unnest([-1, 0, 1]) AS class
    FROM labelled_scores
)
GROUP BY model_name, outcome, bin_no

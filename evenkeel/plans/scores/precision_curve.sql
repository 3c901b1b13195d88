-- uses: labelled_scores
WITH curve AS (
    SELECT DISTINCT model_name, dense_rank() OVER falling AS cutoff_no, prob_profit AS cutoff,
           count(*) OVER falling AS n_signals,
           count(*) FILTER (label = 1) OVER falling AS n_wins,
           count(*) FILTER (label = 1) OVER (PARTITION BY model_name) AS all_wins
    FROM labelled_scores
    WINDOW falling AS (PARTITION BY model_name ORDER BY prob_profit DESC)
)
SELECT model_name, cutoff_no, cutoff, n_signals, n_wins, n_wins / n_signals AS precision,
       coalesce(n_wins / nullif(all_wins, 0), 0) AS recall,
       cutoff_no = coalesce(max(cutoff_no) FILTER (2 * n_wins > n_signals) OVER (PARTITION BY model_name), 0)
           AS is_goal_cutoff
FROM curve

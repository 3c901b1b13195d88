-- uses: measures_by_budget
SELECT *, round(linearity_r2, 9) AS straightness, round(volatility, 4) AS swing
FROM measures_by_budget
WHERE budget = 21 AND is_feasible

-- uses: clean_amounts, clean_dates
SELECT portfolio_id, strategy, CAST(opened_at AS DATE) AS trade_day, count(*) AS n_trades, sum(pnl) AS pnl,
       count(*) FILTER (NOT is_parsed) AS zeroed_amounts
FROM sheet_rows JOIN clean_amounts USING (sheet_row_id) JOIN clean_dates USING (sheet_row_id)
WHERE is_valid AND strategy IS NOT NULL
GROUP BY portfolio_id, strategy, trade_day

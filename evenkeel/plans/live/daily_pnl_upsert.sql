-- uses: trading_days
SELECT * FROM trading_days

-- uses: current_bars
SELECT * FROM current_bars

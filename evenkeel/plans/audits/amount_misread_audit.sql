-- uses: clean_amounts
WITH judged AS (
    SELECT sheet_row_id, portfolio_id, amount_text, pnl,
           TRY_CAST(regexp_extract(regexp_replace(amount_text, '["(),]', '', 'g'), '[-+]?\d*\.?\d+') AS DECIMAL(20, 4))
               * CASE WHEN amount_text LIKE '%(%)%' THEN -1 ELSE 1 END AS with_point,
           trim(amount_text, ' ') <> '' AND NOT is_parsed AS is_unparsed,
           contains(amount_text, '.')
               AND regexp_matches(split_part(amount_text, '.', -1), '^\d\d?(\D|$)')
               AND NOT contains(split_part(amount_text, '.', -1), ',') AS has_decimal_point,
           pnl > 0 AND (contains(amount_text, '-') OR contains(amount_text, '−')) AS lost_sign
    FROM sheet_rows JOIN clean_amounts USING (sheet_row_id)
)
SELECT sheet_row_id, portfolio_id, amount_text, pnl, CAST(coalesce(with_point, 0) AS DECIMAL(20, 4)) AS point_pnl,
       is_unparsed, has_decimal_point, lost_sign
FROM judged
WHERE is_unparsed OR has_decimal_point OR lost_sign

WITH extracted AS (
    SELECT sheet_row_id,
           CASE WHEN amount_text LIKE '%(%)%' THEN -1 ELSE 1 END AS sign,
           regexp_extract(replace(regexp_replace(amount_text, '["().]', '', 'g'), ',', '.'), '[-+]?\d*\.?\d+') AS number
    FROM sheet_rows
)
SELECT sheet_row_id,
       CAST(coalesce(sign * TRY_CAST(number AS DECIMAL(20, 4)), 0) AS DECIMAL(20, 4)) AS pnl,
       TRY_CAST(number AS DECIMAL(20, 4)) IS NOT NULL AS is_parsed
FROM extracted

WITH parts AS (
    SELECT sheet_row_id,
           regexp_extract(
               trim(date_text, ' '),
               '^(\d\d?[/.-]\d\d?[/.-]\d{4}|\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d)(:\d\d)?)?$',
               ['day', 'minute', 'second']
           ) AS part
    FROM sheet_rows
), parsed AS (
    SELECT sheet_row_id,
           try_strptime(
               part.day || ' ' || coalesce(nullif(part.minute, ''), '00:00') || coalesce(nullif(part.second, ''), ':00'),
               ['%d/%m/%Y %H:%M:%S', '%d-%m-%Y %H:%M:%S', '%d.%m.%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']
           ) AS moment
    FROM parts
)
SELECT sheet_row_id,
       CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS opened_at,
       opened_at IS NOT NULL AS is_valid
FROM parsed

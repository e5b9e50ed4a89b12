-- needs: mapped_lines
SELECT symbol, metric, year, value, crawled_date, line_no, reason,
    CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status
FROM (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN NOT regexp_matches(replace(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ',', ''),
                                 '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN 'unparsable_value'
        WHEN metric_name IS NULL THEN 'unmapped_metric'
    END AS reason
    FROM mapped_lines
)

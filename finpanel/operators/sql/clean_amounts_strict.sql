SELECT line_no, value,
    CASE WHEN regexp_matches(replace(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ',', ''),
                             '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(replace(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ',', '') AS DOUBLE) END AS amount
FROM statement_lines

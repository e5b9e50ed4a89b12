WITH a AS (
    SELECT symbol, metric, year, crawled_date, line_no,
        CASE WHEN regexp_matches(replace(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ',', ''),
                                 '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(replace(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ',', '') AS DOUBLE) END AS amount
    FROM statement_lines
)
SELECT symbol, metric, year, min(crawled_date) AS first_crawled, max(crawled_date) AS last_crawled,
    arg_min(amount, (crawled_date, line_no)) AS first_amount,
    arg_max(amount, (crawled_date, -line_no)) AS last_amount,
    count(DISTINCT amount) AS distinct_amounts
FROM a WHERE amount IS NOT NULL
GROUP BY symbol, metric, year
HAVING count(DISTINCT amount) > 1

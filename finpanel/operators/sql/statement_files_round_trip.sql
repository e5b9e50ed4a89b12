SELECT symbol, metric, year, value, crawled_date,
    row_number() OVER (PARTITION BY symbol ORDER BY line_no) - 1 AS line_no
FROM statement_lines

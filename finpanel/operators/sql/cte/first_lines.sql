-- needs: mapped_lines
-- One amount per (symbol, metric_name, year): the first line in file order.
first_lines AS (
    SELECT symbol, metric_name, year, arg_min(amount, line_no) AS amount, min(line_no) AS line_no
    FROM mapped_lines
    WHERE metric_name IS NOT NULL
    GROUP BY symbol, metric_name, year
)

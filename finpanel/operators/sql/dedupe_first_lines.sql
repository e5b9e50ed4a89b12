-- needs: first_lines
SELECT symbol, metric_name, year, amount, line_no FROM first_lines

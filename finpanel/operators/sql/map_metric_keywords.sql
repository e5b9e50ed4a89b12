-- needs: mapped_lines
SELECT line_no, symbol, year, metric, metric_name FROM mapped_lines WHERE metric_name IS NOT NULL

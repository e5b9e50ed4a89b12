-- needs: mapped_lines
SELECT line_no, value, amount FROM mapped_lines

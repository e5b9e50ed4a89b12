-- needs: panel
-- Each company's panel row for its own latest year.
latest AS (
    SELECT * FROM panel QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY year DESC) = 1
)

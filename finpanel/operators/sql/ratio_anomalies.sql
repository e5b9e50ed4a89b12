-- needs: panel
WITH ratios AS (
    SELECT symbol, year, ratio, value
    FROM (SELECT symbol, year, roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin, revenue_growth FROM panel)
    UNPIVOT (value FOR ratio IN (roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin, revenue_growth))
),
centred AS (SELECT *, median(value) OVER (PARTITION BY year, ratio) AS median FROM ratios),
spread AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY year, ratio) AS mad FROM centred)
SELECT symbol, year, ratio, value, median, mad, 0.6745 * (value - median) / mad AS score
FROM spread WHERE mad > 0 AND abs(0.6745 * (value - median) / mad) > 3.5

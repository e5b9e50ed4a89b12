-- needs: health
SELECT symbol, year,
    floor(x1 * 10000 + 0.5) / 10000 AS working_capital_ratio, floor(x2 * 10000 + 0.5) / 10000 AS retained_earnings_ratio,
    floor(x3 * 10000 + 0.5) / 10000 AS ebit_ratio, floor(x4 * 10000 + 0.5) / 10000 AS equity_to_debt_ratio,
    floor(x5 * 10000 + 0.5) / 10000 AS sales_ratio, floor(z * 100 + 0.5) / 100 AS z_score
FROM health

-- needs: levels
SELECT symbol, year, debt_ratio, current_ratio, roa, debt_level, liquidity_level, profitability_level, overall_level FROM assessment

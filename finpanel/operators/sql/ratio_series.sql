-- needs: panel
SELECT symbol, year, ratio, value FROM (
    SELECT symbol, year, 'roa' AS ratio, roa AS value FROM panel
    UNION ALL SELECT symbol, year, 'roe', roe FROM panel
    UNION ALL SELECT symbol, year, 'debt_ratio', debt_ratio FROM panel
    UNION ALL SELECT symbol, year, 'current_ratio', current_ratio FROM panel
    UNION ALL SELECT symbol, year, 'gross_margin', gross_margin FROM panel
    UNION ALL SELECT symbol, year, 'net_profit_margin', net_profit_margin FROM panel
)

-- needs: panel
SELECT symbol, year, "group", series, value FROM (
    SELECT symbol, year, 'financial' AS "group", 'Total Assets' AS series, total_assets / 1e6 AS value FROM panel
    UNION ALL SELECT symbol, year, 'financial', 'Revenue', revenue / 1e6 FROM panel
    UNION ALL SELECT symbol, year, 'financial', 'Gross Profit', gross_profit / 1e6 FROM panel
    UNION ALL SELECT symbol, year, 'financial', 'Net Income', net_income / 1e6 FROM panel
    UNION ALL SELECT symbol, year, 'ratios', 'Current Ratio', current_ratio * 100 FROM panel
    UNION ALL SELECT symbol, year, 'ratios', 'Debt Ratio', debt_ratio * 100 FROM panel
    UNION ALL SELECT symbol, year, 'ratios', 'Roa', roa * 100 FROM panel
    UNION ALL SELECT symbol, year, 'ratios', 'Roe', roe * 100 FROM panel
    UNION ALL SELECT symbol, year, 'growth', 'Revenue Growth', revenue_growth * 100 FROM panel
    UNION ALL SELECT symbol, year, 'growth', 'Gross Margin', gross_margin * 100 FROM panel
    UNION ALL SELECT symbol, year, 'growth', 'Net Profit Margin', net_profit_margin * 100 FROM panel
)

-- needs: panel, latest
WITH ind AS (
    SELECT l.symbol, l.roa, l.roe, l.gross_margin, l.net_profit_margin, l.current_ratio, l.debt_ratio, l.revenue_growth,
        CASE WHEN l.equity <> 0 THEN l.total_debt / l.equity END AS debt_to_equity,
        CASE WHEN f.first_ni <> 0 THEN (l.net_income - f.first_ni) / abs(f.first_ni) END AS profit_growth
    FROM latest l JOIN (SELECT symbol, arg_min(net_income, year) AS first_ni FROM panel GROUP BY symbol) f USING (symbol)
)
SELECT symbol, axis, metric, coalesce(value, 0.0) AS value FROM (
    SELECT symbol, 'Profitability' AS axis, 'roa' AS metric, roa AS value FROM ind
    UNION ALL SELECT symbol, 'Profitability', 'roe', roe FROM ind
    UNION ALL SELECT symbol, 'Profitability', 'gross_margin', gross_margin FROM ind
    UNION ALL SELECT symbol, 'Profitability', 'net_profit_margin', net_profit_margin FROM ind
    UNION ALL SELECT symbol, 'Liquidity', 'current_ratio', current_ratio FROM ind
    UNION ALL SELECT symbol, 'Liquidity', 'quick_ratio', 0.0 FROM ind
    UNION ALL SELECT symbol, 'Leverage', 'debt_ratio', debt_ratio FROM ind
    UNION ALL SELECT symbol, 'Leverage', 'debt_to_equity', debt_to_equity FROM ind
    UNION ALL SELECT symbol, 'Growth', 'revenue_growth', revenue_growth FROM ind
    UNION ALL SELECT symbol, 'Growth', 'profit_growth', profit_growth FROM ind
)

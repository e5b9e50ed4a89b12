-- needs: panel, latest, names
SELECT l.symbol, coalesce(n.name, l.symbol) AS name, l.year AS latest_year,
    l.gross_margin, l.net_profit_margin, l.roa, l.roe, l.current_ratio, l.debt_ratio, l.revenue_growth,
    l.revenue, l.gross_profit, l.net_income, l.total_assets, l.total_debt, l.equity,
    l.current_assets - l.current_liabilities AS working_capital,
    CASE WHEN l.equity <> 0 THEN l.total_debt / l.equity END AS debt_to_equity,
    CASE WHEN f.first_ni <> 0 THEN (l.net_income - f.first_ni) / abs(f.first_ni) END AS profit_growth
FROM latest l
JOIN (SELECT symbol, arg_min(net_income, year) AS first_ni FROM panel GROUP BY symbol) f USING (symbol)
LEFT JOIN names n USING (symbol)

-- needs: profiles
SELECT c.symbol, CASE s.cluster WHEN 0 THEN 'Healthy' WHEN 1 THEN 'Normal' ELSE 'Risky' END AS company_type,
    c.roa, c.roe, c.gross_margin, c.net_profit_margin, c.revenue_growth, c.net_income, c.gross_profit,
    c.debt_ratio, c.current_ratio, c.revenue
FROM classifier_profiles c JOIN stored_clusters s USING (symbol) WHERE s.cluster IN (0, 1, 2)

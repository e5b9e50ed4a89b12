-- needs: display, names
SELECT b.symbol, coalesce(n.name, b.symbol) AS name, b.year,
    CASE WHEN isfinite(b.roa) THEN b.roa ELSE 0 END AS roa,
    CASE WHEN isfinite(b.roe) THEN b.roe ELSE 0 END AS roe,
    CASE WHEN isfinite(b.debt_ratio) THEN b.debt_ratio ELSE 0 END AS debt_ratio,
    CASE WHEN isfinite(b.current_ratio) THEN b.current_ratio ELSE 0 END AS current_ratio,
    CASE WHEN isfinite(b.gross_margin) THEN b.gross_margin ELSE 0 END AS gross_margin,
    CASE WHEN isfinite(b.net_profit_margin) THEN b.net_profit_margin ELSE 0 END AS net_profit_margin,
    CASE WHEN isfinite(b.revenue_growth) THEN b.revenue_growth ELSE 0 END AS revenue_growth,
    b.batch_score AS health_score,
    CASE WHEN b.batch_score >= 70 THEN 'Low' WHEN b.batch_score >= 40 THEN 'Moderate' ELSE 'High' END AS risk_level
FROM batch_scores b LEFT JOIN names n USING (symbol)

-- needs: display, names
SELECT b.symbol, coalesce(n.name, b.symbol) AS name, b.batch_score AS health_score,
    CASE WHEN b.batch_score >= 70 THEN 'Low' WHEN b.batch_score >= 40 THEN 'Moderate' ELSE 'High' END AS risk_level,
    CASE WHEN b.batch_score >= 70 THEN 'Low Risk' WHEN b.batch_score >= 40 THEN 'Moderate Risk' ELSE 'High Risk' END AS bucket
FROM batch_scores b LEFT JOIN names n USING (symbol)

-- needs: health, names
SELECT CAST(row_number() OVER (ORDER BY h.health_score DESC, h.z DESC, h.symbol) AS INTEGER) AS rank,
    h.symbol, coalesce(n.name, h.symbol) AS name, h.year,
    floor(h.z * 100 + 0.5) / 100 AS z_score, h.health_score, h.risk_level,
    h.roa, h.roe, h.debt_ratio, h.current_ratio
FROM health h LEFT JOIN names n USING (symbol)
WHERE h.z IS NOT NULL
ORDER BY h.health_score DESC, h.z DESC, h.symbol
LIMIT 20

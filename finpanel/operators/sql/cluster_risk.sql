-- needs: panel
SELECT p.symbol, c.cluster,
    CASE c.cluster WHEN 0 THEN 'Low' WHEN 1 THEN 'Moderate' WHEN 2 THEN 'High' ELSE 'Unknown' END AS risk_level
FROM (SELECT DISTINCT symbol FROM panel) p
LEFT JOIN (SELECT symbol, min(cluster) AS cluster FROM cluster_assignments GROUP BY symbol) c USING (symbol)

-- needs: health
SELECT e.exchange, coalesce(h.risk_level, 'Unscorable') AS risk_level, count(*) AS companies,
    avg(h.health_score) AS mean_health_score, min(h.health_score) AS min_health_score, max(h.health_score) AS max_health_score
FROM health h
LEFT JOIN (SELECT symbol, arg_max(exchange, (crawled_date, exchange)) AS exchange FROM companies GROUP BY symbol) e USING (symbol)
GROUP BY e.exchange, coalesce(h.risk_level, 'Unscorable')

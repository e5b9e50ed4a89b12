-- needs: panel
SELECT symbol, year, revenue_growth,
    CASE WHEN prev <> 0 THEN (net_income - prev) / abs(prev) END AS profit_growth
FROM (SELECT *, lag(net_income) OVER (PARTITION BY symbol ORDER BY year) AS prev FROM panel)

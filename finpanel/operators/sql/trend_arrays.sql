-- needs: display
SELECT symbol,
    list(year::VARCHAR ORDER BY year) AS years,
    list(revenue ORDER BY year) AS revenue, list(net_income ORDER BY year) AS net_income,
    list(roa ORDER BY year) AS roa, list(roe ORDER BY year) AS roe,
    list(debt_ratio ORDER BY year) AS debt_ratio, list(current_ratio ORDER BY year) AS current_ratio
FROM display GROUP BY symbol

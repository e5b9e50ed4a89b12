-- needs: profiles
SELECT s.cluster, avg(roa) AS roa, avg(roe) AS roe, avg(gross_margin) AS gross_margin,
    avg(net_profit_margin) AS net_profit_margin, avg(revenue_growth) AS revenue_growth, avg(net_income) AS net_income,
    avg(gross_profit) AS gross_profit, avg(debt_ratio) AS debt_ratio, avg(current_ratio) AS current_ratio, avg(revenue) AS revenue
FROM points p JOIN stored_clusters s USING (symbol) GROUP BY s.cluster

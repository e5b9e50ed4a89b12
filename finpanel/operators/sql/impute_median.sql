-- needs: profiles
SELECT symbol,
    coalesce(roa, median(roa) OVER (), 0.0) AS roa, coalesce(roe, median(roe) OVER (), 0.0) AS roe,
    coalesce(gross_margin, median(gross_margin) OVER (), 0.0) AS gross_margin,
    coalesce(net_profit_margin, median(net_profit_margin) OVER (), 0.0) AS net_profit_margin,
    coalesce(revenue_growth, median(revenue_growth) OVER (), 0.0) AS revenue_growth,
    coalesce(net_income, median(net_income) OVER (), 0.0) AS net_income,
    coalesce(gross_profit, median(gross_profit) OVER (), 0.0) AS gross_profit,
    coalesce(debt_ratio, median(debt_ratio) OVER (), 0.0) AS debt_ratio,
    coalesce(current_ratio, median(current_ratio) OVER (), 0.0) AS current_ratio,
    coalesce(revenue, median(revenue) OVER (), 0.0) AS revenue
FROM cluster_profiles

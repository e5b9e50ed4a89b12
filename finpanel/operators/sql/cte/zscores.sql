-- needs: panel
-- z of each reported metric across the company's metrics within (symbol, block, year).
zlong AS (
    UNPIVOT panel ON revenue, cost_of_goods_sold, gross_profit, financial_profit, other_profit, profit_before_tax,
        net_income, current_assets, total_assets, current_liabilities, total_debt, equity,
        roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin, revenue_growth
    INTO NAME metric VALUE value
),
zblocks AS (
    SELECT symbol, block, year, metric,
        CASE WHEN (block = 'amount') = (metric IN ('revenue', 'cost_of_goods_sold', 'gross_profit', 'financial_profit',
             'other_profit', 'profit_before_tax', 'net_income', 'current_assets', 'total_assets', 'current_liabilities',
             'total_debt', 'equity')) THEN value ELSE 0.0 END AS x
    FROM zlong, (VALUES ('amount'), ('ratio')) b(block)
),
zscores AS (
    SELECT symbol, block, year, metric,
        CASE WHEN sd = 0 THEN 0.0 ELSE (x - m) / sd END AS z
    FROM (SELECT *, avg(x) OVER w AS m, stddev_pop(x) OVER w AS sd FROM zblocks
          WINDOW w AS (PARTITION BY symbol, block, year))
)

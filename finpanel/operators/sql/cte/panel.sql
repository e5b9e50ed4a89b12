-- needs: first_lines
-- The company-year panel: twelve amounts and seven ratios with the gap rules.
company_year AS (
    SELECT symbol, year,
        max(amount) FILTER (WHERE metric_name = 'revenue') AS revenue,
        max(amount) FILTER (WHERE metric_name = 'cost_of_goods_sold') AS cost_of_goods_sold,
        max(amount) FILTER (WHERE metric_name = 'gross_profit') AS gross_profit,
        max(amount) FILTER (WHERE metric_name = 'financial_profit') AS financial_profit,
        max(amount) FILTER (WHERE metric_name = 'other_profit') AS other_profit,
        max(amount) FILTER (WHERE metric_name = 'profit_before_tax') AS profit_before_tax,
        max(amount) FILTER (WHERE metric_name = 'net_income') AS net_income,
        max(amount) FILTER (WHERE metric_name = 'current_assets') AS current_assets,
        max(amount) FILTER (WHERE metric_name = 'total_assets') AS total_assets,
        max(amount) FILTER (WHERE metric_name = 'current_liabilities') AS current_liabilities,
        max(amount) FILTER (WHERE metric_name = 'total_debt') AS total_debt,
        max(amount) FILTER (WHERE metric_name = 'equity') AS equity
    FROM first_lines
    GROUP BY symbol, year
),
company_year_flags AS (
    SELECT *,
        bool_or(revenue IS NOT NULL) OVER (PARTITION BY symbol) AS h_revenue,
        bool_or(cost_of_goods_sold IS NOT NULL) OVER (PARTITION BY symbol) AS h_cost_of_goods_sold,
        bool_or(gross_profit IS NOT NULL) OVER (PARTITION BY symbol) AS h_gross_profit,
        bool_or(financial_profit IS NOT NULL) OVER (PARTITION BY symbol) AS h_financial_profit,
        bool_or(other_profit IS NOT NULL) OVER (PARTITION BY symbol) AS h_other_profit,
        bool_or(profit_before_tax IS NOT NULL) OVER (PARTITION BY symbol) AS h_profit_before_tax,
        bool_or(net_income IS NOT NULL) OVER (PARTITION BY symbol) AS h_net_income,
        bool_or(current_assets IS NOT NULL) OVER (PARTITION BY symbol) AS h_current_assets,
        bool_or(total_assets IS NOT NULL) OVER (PARTITION BY symbol) AS h_total_assets,
        bool_or(current_liabilities IS NOT NULL) OVER (PARTITION BY symbol) AS h_current_liabilities,
        bool_or(total_debt IS NOT NULL) OVER (PARTITION BY symbol) AS h_total_debt,
        bool_or(equity IS NOT NULL) OVER (PARTITION BY symbol) AS h_equity,
        last_value(revenue IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY year
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried_revenue,
        row_number() OVER (PARTITION BY symbol ORDER BY year) AS rn
    FROM company_year
),
company_year_growth AS (
    SELECT *, lag(carried_revenue) OVER (PARTITION BY symbol ORDER BY year) AS prev_revenue
    FROM company_year_flags
),
panel AS (
    SELECT symbol, year,
        CASE WHEN h_revenue THEN coalesce(revenue, 0) END AS revenue,
        CASE WHEN h_cost_of_goods_sold THEN coalesce(cost_of_goods_sold, 0) END AS cost_of_goods_sold,
        CASE WHEN h_gross_profit THEN coalesce(gross_profit, 0) END AS gross_profit,
        CASE WHEN h_financial_profit THEN coalesce(financial_profit, 0) END AS financial_profit,
        CASE WHEN h_other_profit THEN coalesce(other_profit, 0) END AS other_profit,
        CASE WHEN h_profit_before_tax THEN coalesce(profit_before_tax, 0) END AS profit_before_tax,
        CASE WHEN h_net_income THEN coalesce(net_income, 0) END AS net_income,
        CASE WHEN h_current_assets THEN coalesce(current_assets, 0) END AS current_assets,
        CASE WHEN h_total_assets THEN coalesce(total_assets, 0) END AS total_assets,
        CASE WHEN h_current_liabilities THEN coalesce(current_liabilities, 0) END AS current_liabilities,
        CASE WHEN h_total_debt THEN coalesce(total_debt, 0) END AS total_debt,
        CASE WHEN h_equity THEN coalesce(equity, 0) END AS equity,
        CASE WHEN h_net_income AND h_total_assets THEN
            coalesce(CASE WHEN total_assets <> 0 THEN net_income / total_assets END, 0) END AS roa,
        CASE WHEN h_net_income AND h_equity THEN
            coalesce(CASE WHEN equity <> 0 THEN net_income / equity END, 0) END AS roe,
        CASE WHEN h_total_debt AND h_total_assets THEN
            coalesce(CASE WHEN total_assets <> 0 THEN total_debt / total_assets END, 0) END AS debt_ratio,
        CASE WHEN h_current_assets AND h_current_liabilities THEN
            coalesce(CASE WHEN current_liabilities <> 0 THEN current_assets / current_liabilities END, 0) END AS current_ratio,
        CASE WHEN h_gross_profit AND h_revenue THEN
            coalesce(CASE WHEN revenue <> 0 THEN gross_profit / revenue END, 0) END AS gross_margin,
        CASE WHEN h_net_income AND h_revenue THEN
            coalesce(CASE WHEN revenue <> 0 THEN net_income / revenue END, 0) END AS net_profit_margin,
        CASE WHEN h_revenue THEN
            CASE WHEN rn = 1 OR carried_revenue IS NULL OR prev_revenue IS NULL OR prev_revenue = 0 THEN 0.0
                 ELSE carried_revenue / prev_revenue - 1 END
        END AS revenue_growth
    FROM company_year_growth
)

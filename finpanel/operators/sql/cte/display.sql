-- needs: panel
-- The display panel: zero-filled key amounts, zero denominators replaced by 1, growth that can be infinite.
display_base AS (
    SELECT symbol, year,
        coalesce(revenue, 0) AS revenue, cost_of_goods_sold, coalesce(gross_profit, 0) AS gross_profit,
        financial_profit, other_profit, profit_before_tax, coalesce(net_income, 0) AS net_income,
        coalesce(current_assets, 0) AS current_assets, coalesce(total_assets, 0) AS total_assets,
        coalesce(current_liabilities, 0) AS current_liabilities, coalesce(total_debt, 0) AS total_debt,
        coalesce(equity, 0) AS equity
    FROM panel
),
display AS (
    SELECT symbol, year, revenue, cost_of_goods_sold, gross_profit, financial_profit, other_profit,
        profit_before_tax, net_income, current_assets, total_assets, current_liabilities, total_debt, equity,
        net_income / (CASE WHEN total_assets = 0 THEN 1 ELSE total_assets END) AS roa,
        net_income / (CASE WHEN total_assets - total_debt = 0 THEN 1 ELSE total_assets - total_debt END) AS roe,
        total_debt / (CASE WHEN total_assets = 0 THEN 1 ELSE total_assets END) AS debt_ratio,
        current_assets / (CASE WHEN current_liabilities = 0 THEN 1 ELSE current_liabilities END) AS current_ratio,
        gross_profit / (CASE WHEN revenue = 0 THEN 1 ELSE revenue END) AS gross_margin,
        net_income / (CASE WHEN revenue = 0 THEN 1 ELSE revenue END) AS net_profit_margin,
        CASE WHEN prev_rev IS NULL THEN 0.0 WHEN prev_rev = 0 AND revenue = 0 THEN 0.0
             WHEN prev_rev = 0 THEN (CASE WHEN revenue > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END)
             ELSE revenue / prev_rev - 1 END AS revenue_growth,
        CASE WHEN prev_ni IS NULL THEN 0.0 WHEN prev_ni = 0 AND net_income = 0 THEN 0.0
             WHEN prev_ni = 0 THEN (CASE WHEN net_income > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END)
             ELSE net_income / prev_ni - 1 END AS net_income_growth,
        total_assets - total_debt AS total_equity,
        make_date(year, 1, 1) AS period
    FROM (SELECT *, lag(revenue) OVER w AS prev_rev, lag(net_income) OVER w AS prev_ni
          FROM display_base WINDOW w AS (PARTITION BY symbol ORDER BY year))
),
display_latest AS (
    SELECT * FROM display QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY year DESC) = 1
),
batch_scores AS (
    SELECT *,
        floor(least(100.0, greatest(0.0,
            CASE WHEN bz > 2.99 THEN 70 + 30 * (bz - 2.99) / 2.01
                 WHEN bz > 1.81 THEN 40 + 30 * (bz - 1.81) / 1.18
                 ELSE 40 * bz / 1.81 END)) * 100 + 0.5) / 100 AS batch_score
    FROM (SELECT *,
            1.2 * coalesce(CASE WHEN total_assets <> 0 THEN (current_assets - current_liabilities) / total_assets END, 0)
          + 1.4 * coalesce(CASE WHEN total_assets <> 0 THEN net_income / total_assets END, 0)
          + 3.3 * coalesce(CASE WHEN total_assets <> 0 THEN profit_before_tax / total_assets END, 0)
          + 0.6 * coalesce(CASE WHEN total_debt <> 0 THEN (total_assets - total_debt) / total_debt END, 0)
          + 1.0 * coalesce(CASE WHEN total_assets <> 0 THEN revenue / total_assets END, 0) AS bz
          FROM display_latest)
)

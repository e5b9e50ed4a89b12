-- needs: zscores
-- Cluster profiles (all columns) and classifier profiles (first four (block, year) columns).
cluster_profiles AS (
    SELECT symbol,
        avg(z) FILTER (WHERE metric = 'roa') AS roa, avg(z) FILTER (WHERE metric = 'roe') AS roe,
        avg(z) FILTER (WHERE metric = 'gross_margin') AS gross_margin,
        avg(z) FILTER (WHERE metric = 'net_profit_margin') AS net_profit_margin,
        avg(z) FILTER (WHERE metric = 'revenue_growth') AS revenue_growth,
        avg(z) FILTER (WHERE metric = 'net_income') AS net_income, avg(z) FILTER (WHERE metric = 'gross_profit') AS gross_profit,
        avg(z) FILTER (WHERE metric = 'debt_ratio') AS debt_ratio, avg(z) FILTER (WHERE metric = 'current_ratio') AS current_ratio,
        avg(z) FILTER (WHERE metric = 'revenue') AS revenue
    FROM zscores GROUP BY symbol
),
classifier_cols AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY CASE WHEN block = 'amount' THEN 0 ELSE 1 END, year) AS col
    FROM zscores
),
classifier_profiles AS (
    SELECT symbol,
        avg(z) FILTER (WHERE metric = 'roa') AS roa, avg(z) FILTER (WHERE metric = 'roe') AS roe,
        avg(z) FILTER (WHERE metric = 'gross_margin') AS gross_margin,
        avg(z) FILTER (WHERE metric = 'net_profit_margin') AS net_profit_margin,
        avg(z) FILTER (WHERE metric = 'revenue_growth') AS revenue_growth,
        avg(z) FILTER (WHERE metric = 'net_income') AS net_income, avg(z) FILTER (WHERE metric = 'gross_profit') AS gross_profit,
        avg(z) FILTER (WHERE metric = 'debt_ratio') AS debt_ratio, avg(z) FILTER (WHERE metric = 'current_ratio') AS current_ratio,
        avg(z) FILTER (WHERE metric = 'revenue') AS revenue
    FROM classifier_cols WHERE col <= 4 GROUP BY symbol
),
points AS (
    SELECT symbol,
        coalesce(roa, avg(roa) OVER (), 0.0) AS roa, coalesce(roe, avg(roe) OVER (), 0.0) AS roe,
        coalesce(gross_margin, avg(gross_margin) OVER (), 0.0) AS gross_margin,
        coalesce(net_profit_margin, avg(net_profit_margin) OVER (), 0.0) AS net_profit_margin,
        coalesce(revenue_growth, avg(revenue_growth) OVER (), 0.0) AS revenue_growth,
        coalesce(net_income, avg(net_income) OVER (), 0.0) AS net_income,
        coalesce(gross_profit, avg(gross_profit) OVER (), 0.0) AS gross_profit,
        coalesce(debt_ratio, avg(debt_ratio) OVER (), 0.0) AS debt_ratio,
        coalesce(current_ratio, avg(current_ratio) OVER (), 0.0) AS current_ratio,
        coalesce(revenue, avg(revenue) OVER (), 0.0) AS revenue
    FROM cluster_profiles
),
stored_clusters AS (
    SELECT symbol, min(cluster) AS cluster FROM cluster_assignments GROUP BY symbol
)

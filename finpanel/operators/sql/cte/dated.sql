-- Dated statements typed, six ratios, then nulls filled from neighbouring rows of the company.
dated_typed AS (
    SELECT symbol,
        CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
        date AS raw_date, revenue AS raw_revenue, profit AS raw_profit, assets AS raw_assets, liabilities AS raw_liabilities,
        CASE WHEN regexp_matches(regexp_replace(replace(replace(revenue, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(regexp_replace(replace(replace(revenue, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS DOUBLE) END AS revenue,
        CASE WHEN regexp_matches(regexp_replace(replace(replace(profit, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(regexp_replace(replace(replace(profit, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS DOUBLE) END AS profit,
        CASE WHEN regexp_matches(regexp_replace(replace(replace(assets, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(regexp_replace(replace(replace(assets, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS DOUBLE) END AS assets,
        CASE WHEN regexp_matches(regexp_replace(replace(replace(liabilities, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(regexp_replace(replace(replace(liabilities, ',', ''), '₫', ''), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS DOUBLE) END AS liabilities
    FROM dated_statements
),
dated_raw_ratios AS (
    SELECT *,
        CASE WHEN liabilities <> 0 AND isfinite(assets / liabilities) THEN assets / liabilities END AS current_ratio,
        CASE WHEN assets - liabilities <> 0 AND isfinite(liabilities / (assets - liabilities)) THEN liabilities / (assets - liabilities) END AS debt_to_equity,
        CASE WHEN assets <> 0 AND isfinite(profit / assets) THEN profit / assets END AS return_on_assets,
        CASE WHEN assets - liabilities <> 0 AND isfinite(profit / (assets - liabilities)) THEN profit / (assets - liabilities) END AS return_on_equity,
        CASE WHEN revenue <> 0 AND isfinite(profit / revenue) THEN profit / revenue END AS profit_margin,
        CASE WHEN assets <> 0 AND isfinite(revenue / assets) THEN revenue / assets END AS asset_turnover
    FROM dated_typed
),
dated_ratios AS (
    SELECT symbol, date,
        coalesce(last_value(revenue IGNORE NULLS) OVER b, first_value(revenue IGNORE NULLS) OVER a) AS revenue,
        coalesce(last_value(profit IGNORE NULLS) OVER b, first_value(profit IGNORE NULLS) OVER a) AS profit,
        coalesce(last_value(assets IGNORE NULLS) OVER b, first_value(assets IGNORE NULLS) OVER a) AS assets,
        coalesce(last_value(liabilities IGNORE NULLS) OVER b, first_value(liabilities IGNORE NULLS) OVER a) AS liabilities,
        coalesce(last_value(current_ratio IGNORE NULLS) OVER b, first_value(current_ratio IGNORE NULLS) OVER a) AS current_ratio,
        coalesce(last_value(debt_to_equity IGNORE NULLS) OVER b, first_value(debt_to_equity IGNORE NULLS) OVER a) AS debt_to_equity,
        coalesce(last_value(return_on_assets IGNORE NULLS) OVER b, first_value(return_on_assets IGNORE NULLS) OVER a) AS return_on_assets,
        coalesce(last_value(return_on_equity IGNORE NULLS) OVER b, first_value(return_on_equity IGNORE NULLS) OVER a) AS return_on_equity,
        coalesce(last_value(profit_margin IGNORE NULLS) OVER b, first_value(profit_margin IGNORE NULLS) OVER a) AS profit_margin,
        coalesce(last_value(asset_turnover IGNORE NULLS) OVER b, first_value(asset_turnover IGNORE NULLS) OVER a) AS asset_turnover
    FROM dated_raw_ratios
    WINDOW b AS (PARTITION BY symbol ORDER BY date ASC NULLS LAST, raw_revenue ASC NULLS FIRST, raw_profit ASC NULLS FIRST,
                 raw_assets ASC NULLS FIRST, raw_liabilities ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           a AS (PARTITION BY symbol ORDER BY date ASC NULLS LAST, raw_revenue ASC NULLS FIRST, raw_profit ASC NULLS FIRST,
                 raw_assets ASC NULLS FIRST, raw_liabilities ASC NULLS FIRST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)

-- One display name per symbol: latest crawl among rows with a name, ties to the greatest name.
names AS (
    SELECT symbol, arg_max(name, (crawled_date, name)) AS name
    FROM companies WHERE name IS NOT NULL GROUP BY symbol
)

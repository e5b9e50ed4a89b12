-- needs: panel
WITH categories AS (
    SELECT symbol, category FROM companies WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY crawled_date DESC NULLS LAST, category DESC) = 1
),
rows AS (
    SELECT p.*, c.category, b.revenue AS earlier
    FROM panel p LEFT JOIN categories c USING (symbol)
    LEFT JOIN panel b ON b.symbol = p.symbol AND b.year = p.year - 1 AND b.revenue > 0 AND p.revenue > 0
)
SELECT category, year, count(*) AS companies, sum(revenue) AS revenue, sum(net_income) AS net_income,
    count(earlier) AS matched_companies,
    sum(revenue) FILTER (WHERE earlier IS NOT NULL) / sum(earlier) - 1 AS revenue_growth,
    median(roa) AS median_roa, median(debt_ratio) AS median_debt_ratio
FROM rows GROUP BY category, year

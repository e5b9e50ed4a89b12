-- needs: latest
WITH categories AS (
    SELECT symbol, category FROM companies WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY crawled_date DESC NULLS LAST, category DESC) = 1
),
latest_ratios AS (
    SELECT symbol, metric, value
    FROM (SELECT symbol, roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin FROM latest)
    UNPIVOT (value FOR metric IN (roa, roe, debt_ratio, current_ratio, gross_margin, net_profit_margin))
)
SELECT symbol, metric, category, value,
    count(*) OVER peers AS peers,
    median(value) OVER peers AS peer_median,
    rank() OVER (PARTITION BY category, metric ORDER BY value DESC) AS value_rank
FROM latest_ratios JOIN categories USING (symbol)
WINDOW peers AS (PARTITION BY category, metric)

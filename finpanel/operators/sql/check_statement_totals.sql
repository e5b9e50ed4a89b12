-- needs: mapped_lines
WITH named AS (
    SELECT symbol, year, crawled_date, line_no, metric_name,
        replace(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), ',', '') AS text
    FROM mapped_lines
    WHERE metric_name <> 'revenue' OR contains(lower(nfc_normalize(metric)), 'doanh thu thuần')
),
amounts AS (
    SELECT symbol, year, crawled_date, metric_name,
        CASE WHEN regexp_matches(text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(text AS DOUBLE) END AS amount
    FROM named
    QUALIFY row_number() OVER (PARTITION BY symbol, year, crawled_date, metric_name ORDER BY line_no) = 1
),
checks AS (
    SELECT t.symbol, t.year, t.crawled_date, CASE t.metric_name WHEN 'revenue' THEN 'gross' ELSE 'balance' END AS check_name,
        t.amount AS reported, a.amount + b.amount AS computed
    FROM amounts t
    JOIN amounts a ON a.symbol = t.symbol AND a.year = t.year AND a.crawled_date = t.crawled_date
        AND a.metric_name = CASE t.metric_name WHEN 'revenue' THEN 'cost_of_goods_sold' ELSE 'total_debt' END
    JOIN amounts b ON b.symbol = t.symbol AND b.year = t.year AND b.crawled_date = t.crawled_date
        AND b.metric_name = CASE t.metric_name WHEN 'revenue' THEN 'gross_profit' ELSE 'equity' END
    WHERE t.metric_name IN ('revenue', 'total_assets')
)
SELECT symbol, year, crawled_date, check_name, reported, computed, reported - computed AS difference
FROM checks WHERE abs(reported - computed) > 0.001 * greatest(abs(reported), abs(computed))

-- needs: listing
WITH sightings AS (
    SELECT l.symbol, l.name, CASE WHEN coalesce(json_type(i.it, '$.TradeCenterId'), 'NULL') <> 'NULL' THEN l.exchange END AS exchange,
        l.category, l.price, l.crawled_date, 1 AS src, l.fetched_at, l.response_id, l.item_pos
    FROM listing l JOIN listing_items i ON i.response_id = l.response_id AND i.item_pos = l.item_pos
    WHERE l.symbol <> ''
    UNION ALL
    SELECT symbol, name, exchange, category, price, crawled_date, 0, NULL, NULL, NULL FROM companies
),
daily AS (
    SELECT symbol, crawled_date, CASE WHEN regexp_matches(name, '[^\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]') THEN name END AS name,
        exchange, CASE WHEN regexp_matches(category, '[^\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]') THEN category END AS category
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY symbol, crawled_date ORDER BY src DESC, fetched_at DESC, response_id DESC, item_pos DESC,
        name IS NOT NULL DESC, name DESC, exchange IS NOT NULL DESC, exchange DESC,
        category IS NOT NULL DESC, category DESC, price IS NOT NULL DESC, price DESC) = 1
),
filled AS (
    SELECT symbol, crawled_date,
        coalesce(last_value(name IGNORE NULLS) OVER past, first_value(name IGNORE NULLS) OVER future) AS name,
        coalesce(last_value(exchange IGNORE NULLS) OVER past, first_value(exchange IGNORE NULLS) OVER future, 'HOSE') AS exchange,
        coalesce(last_value(category IGNORE NULLS) OVER past, first_value(category IGNORE NULLS) OVER future) AS category
    FROM daily
    WINDOW past AS (PARTITION BY symbol ORDER BY crawled_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        future AS (PARTITION BY symbol ORDER BY crawled_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
compared AS (
    SELECT *, concat_ws(chr(1), coalesce(nfc_normalize(regexp_replace(name, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), chr(2)),
        exchange, coalesce(nfc_normalize(regexp_replace(category, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), chr(2))) AS same
    FROM filled
),
begun AS (SELECT *, coalesce(same <> lag(same) OVER (PARTITION BY symbol ORDER BY crawled_date), true)::INT AS begins FROM compared),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY symbol ORDER BY crawled_date) AS period FROM begun)
SELECT symbol, arg_min(name, crawled_date) FILTER (WHERE begins = 1) AS name, arg_min(exchange, crawled_date) AS exchange,
    arg_min(category, crawled_date) FILTER (WHERE begins = 1) AS category, min(crawled_date) AS valid_from,
    lead(min(crawled_date)) OVER (PARTITION BY symbol ORDER BY min(crawled_date)) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY symbol, period

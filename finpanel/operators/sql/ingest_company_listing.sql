-- needs: listing
WITH sightings AS (
    SELECT symbol, name, exchange, category, price, crawled_date, 1 AS src, fetched_at, response_id, item_pos::BIGINT AS item_pos
    FROM listing WHERE symbol <> ''
    UNION ALL
    SELECT symbol, name, exchange, category, price, crawled_date, 0, NULL, NULL, NULL FROM companies
)
SELECT symbol, name, exchange, category, price, crawled_date FROM sightings
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY crawled_date DESC, src DESC, fetched_at DESC, response_id DESC,
    item_pos DESC, name IS NOT NULL DESC, name DESC, exchange IS NOT NULL DESC, exchange DESC,
    category IS NOT NULL DESC, category DESC, price IS NOT NULL DESC, price DESC) = 1

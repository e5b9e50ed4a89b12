-- Usable listing responses and one row per Data item.
listing_ok AS (
    SELECT response_id, fetched_at, body::JSON AS j FROM listing_responses
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.Success') = 'BOOLEAN', false)
      AND coalesce(json_extract_string(body, '$.Success') = 'true', false)
      AND coalesce(json_type(body, '$.Data') = 'ARRAY', false)
),
listing_items AS (
    SELECT response_id, fetched_at, i AS item_pos, json_extract(j, '$.Data[' || i || ']') AS it
    FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.Data') AS BIGINT))) AS i FROM listing_ok)
),
listing AS (
    SELECT response_id, CAST(item_pos AS INTEGER) AS item_pos,
        coalesce(json_extract_string(it, '$.Symbol'), '') AS symbol,
        coalesce(json_extract_string(it, '$.CompanyName'), '') AS name,
        CASE TRY_CAST(json_extract_string(it, '$.TradeCenterId') AS DOUBLE) WHEN 2 THEN 'HNX' WHEN 8 THEN 'UPCOM' ELSE 'HOSE' END AS exchange,
        coalesce(json_extract_string(it, '$.CategoryName'), '') AS category,
        coalesce(TRY_CAST(json_extract_string(it, '$.Price') AS DOUBLE), 0.0) AS price,
        CAST(fetched_at AS DATE) AS crawled_date,
        fetched_at
    FROM listing_items
)

SELECT symbol, list_sort(list_distinct(flatten(list(
    list_concat([year], list_transform(regexp_extract_all(lower(nfc_normalize(metric)), 'năm\s+(\d{4})', 1), lambda x: x::INTEGER))
))), 'DESC') AS years
FROM statement_lines GROUP BY symbol

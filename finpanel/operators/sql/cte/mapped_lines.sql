-- Statement lines with their keyword-mapped metric name and lenient amount.
mapped_lines AS (
    SELECT symbol, year, line_no, metric, value, crawled_date,
        CASE
            WHEN contains(lower(nfc_normalize(metric)), 'doanh thu') THEN 'revenue'
            WHEN contains(lower(nfc_normalize(metric)), 'giá vốn') THEN 'cost_of_goods_sold'
            WHEN contains(lower(nfc_normalize(metric)), 'lợi nhuận gộp') THEN 'gross_profit'
            WHEN contains(lower(nfc_normalize(metric)), 'lợi nhuận tài chính') THEN 'financial_profit'
            WHEN contains(lower(nfc_normalize(metric)), 'lợi nhuận khác') THEN 'other_profit'
            WHEN contains(lower(nfc_normalize(metric)), 'lợi nhuận trước thuế') THEN 'profit_before_tax'
            WHEN contains(lower(nfc_normalize(metric)), 'lợi nhuận sau thuế') THEN 'net_income'
            WHEN contains(lower(nfc_normalize(metric)), 'tài sản lưu động') THEN 'current_assets'
            WHEN contains(lower(nfc_normalize(metric)), 'tổng tài sản') THEN 'total_assets'
            WHEN contains(lower(nfc_normalize(metric)), 'nợ ngắn hạn') THEN 'current_liabilities'
            WHEN contains(lower(nfc_normalize(metric)), 'tổng nợ') THEN 'total_debt'
            WHEN contains(lower(nfc_normalize(metric)), 'vốn chủ sở hữu') THEN 'equity'
        END AS metric_name,
        CASE
            WHEN value IS NULL THEN 0.0
            WHEN regexp_matches(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'),
                                '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(value, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS DOUBLE)
            WHEN regexp_matches(regexp_replace(value, '[^0-9.\-]', '', 'g'), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(value, '[^0-9.\-]', '', 'g') AS DOUBLE)
            ELSE 0.0
        END AS amount
    FROM statement_lines
)

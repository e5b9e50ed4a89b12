SELECT line_no, symbol, year, metric, metric_name FROM (
    SELECT *, CASE
        WHEN m IN ('Doanh thu', 'Doanh thu bán hàng', 'Doanh thu thuần', 'Doanh thu bán hàng và CCDV', 'Doanh thu thuần HĐKD bảo hiểm',
                   'Doanh thu thuần hoạt động kinh doanh bảo hiểm', 'Doanh thu thuần hoạt động kinh doanh',
                   'Doanh thu thuần từ hoạt động kinh doanh', 'Doanh thu thuần từ hoạt động kinh doanh bảo hiểm') THEN 'revenue'
        WHEN m = 'Giá vốn hàng bán' THEN 'cost_of_goods_sold'
        WHEN m IN ('Lợi nhuận gộp', 'Lợi nhuận gộp về BH và CCDV') THEN 'gross_profit'
        WHEN m = 'Lợi nhuận tài chính' THEN 'financial_profit'
        WHEN m = 'Lợi nhuận khác' THEN 'other_profit'
        WHEN m = 'Tổng lợi nhuận trước thuế' THEN 'profit_before_tax'
        WHEN m = 'Lợi nhuận sau thuế' THEN 'net_income'
        WHEN m = 'Lợi nhuận sau thuế của công ty mẹ' THEN 'parent_company_profit'
        WHEN m = 'Tổng tài sản lưu động ngắn hạn' THEN 'current_assets'
        WHEN m = 'Tổng tài sản' THEN 'total_assets'
        WHEN m = 'Nợ ngắn hạn' THEN 'current_liabilities'
        WHEN m = 'Tổng nợ' THEN 'total_debt'
        WHEN m = 'Vốn chủ sở hữu' THEN 'equity'
    END AS metric_name
    FROM (SELECT *, regexp_replace(nfc_normalize(metric), '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS m
          FROM statement_lines)
) WHERE metric_name IS NOT NULL

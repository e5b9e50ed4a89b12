-- needs: latest
SELECT symbol, side, part, amount,
    CASE WHEN side_total <> 0 THEN amount / side_total END AS share
FROM (
    SELECT *, CASE WHEN side = 'assets' THEN a_total ELSE f_total END AS side_total FROM (
        SELECT symbol, 'assets' AS side, 'current' AS part, current_assets AS amount,
               current_assets + 0.0 + (total_assets - current_assets - 0.0) AS a_total, NULL::DOUBLE AS f_total FROM latest
        UNION ALL SELECT symbol, 'assets', 'fixed', 0.0, current_assets + 0.0 + (total_assets - current_assets - 0.0), NULL FROM latest
        UNION ALL SELECT symbol, 'assets', 'other', total_assets - current_assets - 0.0, current_assets + 0.0 + (total_assets - current_assets - 0.0), NULL FROM latest
        UNION ALL SELECT symbol, 'funding', 'current_liabilities', current_liabilities, NULL, current_liabilities + (total_debt - current_liabilities) + equity FROM latest
        UNION ALL SELECT symbol, 'funding', 'long_term_debt', total_debt - current_liabilities, NULL, current_liabilities + (total_debt - current_liabilities) + equity FROM latest
        UNION ALL SELECT symbol, 'funding', 'equity', equity, NULL, current_liabilities + (total_debt - current_liabilities) + equity FROM latest
    )
)

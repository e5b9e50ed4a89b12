-- needs: panel, levels
SELECT e.symbol,
    CASE WHEN e.last_d > e.first_d THEN 'increasing' ELSE 'decreasing' END AS debt_trend,
    CASE WHEN e.last_c > e.first_c THEN 'increasing' ELSE 'decreasing' END AS liquidity_trend,
    CASE WHEN e.last_r > e.first_r THEN 'improving' ELSE 'declining' END AS profitability_trend,
    a.overall_level, a.debt_ratio, a.current_ratio, a.roa
FROM (SELECT symbol, arg_min(debt_ratio, year) AS first_d, arg_max(debt_ratio, year) AS last_d,
             arg_min(current_ratio, year) AS first_c, arg_max(current_ratio, year) AS last_c,
             arg_min(roa, year) AS first_r, arg_max(roa, year) AS last_r
      FROM panel GROUP BY symbol) e
JOIN assessment a USING (symbol)

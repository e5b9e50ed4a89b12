-- needs: latest
SELECT symbol, metric, value, benchmark, value - benchmark AS difference FROM (
    SELECT symbol, 'roa' AS metric, roa AS value, 0.05 AS benchmark FROM latest
    UNION ALL SELECT symbol, 'roe', roe, 0.15 FROM latest
    UNION ALL SELECT symbol, 'debt_ratio', debt_ratio, 0.6 FROM latest
    UNION ALL SELECT symbol, 'current_ratio', current_ratio, 1.5 FROM latest
)

-- needs: latest
-- Rule-based risk levels on each latest row.
levels AS (
    SELECT symbol, year, debt_ratio, current_ratio, roa,
        CASE WHEN debt_ratio > 0.8 THEN 'High' WHEN debt_ratio > 0.6 THEN 'Moderate' ELSE 'Low' END AS debt_level,
        CASE WHEN current_ratio < 1.0 THEN 'High' WHEN current_ratio < 1.5 THEN 'Moderate' ELSE 'Low' END AS liquidity_level,
        CASE WHEN roa < 0 THEN 'High' WHEN roa < 0.05 THEN 'Moderate' ELSE 'Low' END AS profitability_level
    FROM latest
),
assessment AS (
    SELECT *, CASE WHEN highs >= 2 THEN 'High' WHEN highs = 1 THEN 'Moderate' ELSE 'Low' END AS overall_level
    FROM (SELECT *, (debt_level = 'High')::INT + (liquidity_level = 'High')::INT + (profitability_level = 'High')::INT AS highs FROM levels)
)

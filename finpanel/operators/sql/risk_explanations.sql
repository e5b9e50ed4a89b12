-- needs: levels
WITH parts AS (
    SELECT symbol, 'debt' AS part, debt_level AS level, debt_ratio AS value FROM assessment
    UNION ALL SELECT symbol, 'liquidity', liquidity_level, current_ratio FROM assessment
    UNION ALL SELECT symbol, 'profitability', profitability_level, roa FROM assessment
)
SELECT symbol, part, level, value,
    CASE part || ' ' || level
        WHEN 'debt High' THEN 'Company has very high debt levels, indicating significant financial risk'
        WHEN 'debt Moderate' THEN 'Company has elevated debt levels that should be monitored'
        WHEN 'debt Low' THEN 'Company maintains reasonable debt levels'
        WHEN 'liquidity High' THEN 'Company may face short-term liquidity challenges'
        WHEN 'liquidity Moderate' THEN 'Company has adequate but not strong liquidity'
        WHEN 'liquidity Low' THEN 'Company maintains strong liquidity position'
        WHEN 'profitability High' THEN 'Company is not generating positive returns on assets'
        WHEN 'profitability Moderate' THEN 'Company''s return on assets is below industry average'
        WHEN 'profitability Low' THEN 'Company maintains strong profitability'
    END AS explanation
FROM parts

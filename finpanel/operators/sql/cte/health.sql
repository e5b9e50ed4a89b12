-- needs: latest
-- Altman terms, Z and health score on each latest row.
altman AS (
    SELECT *,
        (total_assets <> 0 AND total_debt <> 0 AND current_assets IS NOT NULL AND current_liabilities IS NOT NULL
         AND equity IS NOT NULL AND profit_before_tax IS NOT NULL AND revenue IS NOT NULL) IS TRUE AS z_ok
    FROM latest
),
altman_terms AS (
    SELECT *,
        CASE WHEN z_ok THEN (current_assets - current_liabilities) / total_assets END AS x1,
        CASE WHEN z_ok THEN equity / total_assets END AS x2,
        CASE WHEN z_ok THEN profit_before_tax / total_assets END AS x3,
        CASE WHEN z_ok THEN equity / total_debt END AS x4,
        CASE WHEN z_ok THEN revenue / total_assets END AS x5
    FROM altman
),
health AS (
    SELECT *,
        floor(CASE WHEN z IS NULL THEN NULL
             WHEN z > 2.99 THEN least(100.0, 70 + 10 * (z - 2.99))
             WHEN z > 1.81 THEN 40 + 25 * (z - 1.81)
             ELSE greatest(1.0, 22 * z) END * 100 + 0.5) / 100 AS health_score,
        CASE WHEN z > 2.99 THEN 'Low' WHEN z > 1.81 THEN 'Moderate' WHEN z IS NOT NULL THEN 'High' END AS risk_level
    FROM (SELECT *, 1.2 * x1 + 1.4 * x2 + 3.3 * x3 + 0.6 * x4 + 1.0 * x5 AS z FROM altman_terms)
)

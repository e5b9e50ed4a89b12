-- needs: profiles
WITH labelled AS (
    SELECT CASE s.cluster WHEN 0 THEN 'Healthy' WHEN 1 THEN 'Normal' ELSE 'Risky' END AS company_type
    FROM classifier_profiles c JOIN stored_clusters s USING (symbol) WHERE s.cluster IN (0, 1, 2)
)
SELECT company_type, count(*) AS companies,
    (sum(count(*)) OVER ()) / (count(*) OVER () * count(*)) AS weight
FROM labelled GROUP BY company_type

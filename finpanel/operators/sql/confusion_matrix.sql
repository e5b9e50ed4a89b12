-- needs: rating_pairs
SELECT t.c AS true_class, p.c AS predicted_class, count(pairs.symbol) AS companies
FROM (VALUES ('Low'), ('Moderate'), ('High')) t(c)
CROSS JOIN (VALUES ('Low'), ('Moderate'), ('High')) p(c)
LEFT JOIN pairs ON pairs.truth = t.c AND pairs.prediction = p.c
GROUP BY t.c, p.c

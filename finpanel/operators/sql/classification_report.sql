-- needs: rating_pairs
WITH classes AS (SELECT * FROM (VALUES ('Low'), ('Moderate'), ('High')) v(c)),
counts AS (
    SELECT c,
        (SELECT count(*) FROM pairs WHERE truth = c) AS t,
        (SELECT count(*) FROM pairs WHERE prediction = c) AS p,
        (SELECT count(*) FROM pairs WHERE truth = c AND prediction = c) AS tp
    FROM classes
),
per_class AS (
    SELECT c AS class,
        CASE WHEN p > 0 THEN tp / p ELSE 0.0 END AS precision,
        CASE WHEN t > 0 THEN tp / t ELSE 0.0 END AS recall, t AS support
    FROM counts WHERE t + p > 0
),
rows AS (
    SELECT class, precision, recall,
        CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, support
    FROM per_class
),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE truth = prediction) AS correct FROM pairs)
SELECT class, precision, recall, f1, support FROM rows
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN correct / n ELSE 0.0 END, n FROM total
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM total) FROM rows
UNION ALL SELECT 'weighted avg',
    coalesce(sum(precision * support) / (SELECT n FROM total), 0.0), coalesce(sum(recall * support) / (SELECT n FROM total), 0.0),
    coalesce(sum(f1 * support) / (SELECT n FROM total), 0.0), (SELECT n FROM total) FROM rows

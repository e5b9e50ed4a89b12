-- needs: profiles
WITH pts AS (SELECT p.*, s.cluster FROM points p JOIN stored_clusters s USING (symbol)),
sizes AS (SELECT cluster, count(*) AS n FROM pts GROUP BY cluster),
pair AS (
    SELECT a.symbol, a.cluster AS ca, b.cluster AS cb,
        sqrt((a.roa - b.roa) ^ 2 + (a.roe - b.roe) ^ 2 + (a.gross_margin - b.gross_margin) ^ 2
           + (a.net_profit_margin - b.net_profit_margin) ^ 2 + (a.revenue_growth - b.revenue_growth) ^ 2
           + (a.net_income - b.net_income) ^ 2 + (a.gross_profit - b.gross_profit) ^ 2
           + (a.debt_ratio - b.debt_ratio) ^ 2 + (a.current_ratio - b.current_ratio) ^ 2 + (a.revenue - b.revenue) ^ 2) AS d
    FROM pts a JOIN pts b ON a.symbol <> b.symbol
),
per_cluster AS (SELECT symbol, ca, cb, avg(d) AS md FROM pair GROUP BY symbol, ca, cb),
per_point AS (
    SELECT p.symbol, p.cluster,
        (SELECT md FROM per_cluster c WHERE c.symbol = p.symbol AND c.cb = p.cluster) AS a,
        (SELECT min(md) FROM per_cluster c WHERE c.symbol = p.symbol AND c.cb <> p.cluster) AS b,
        (SELECT n FROM sizes z WHERE z.cluster = p.cluster) AS n
    FROM pts p
),
s AS (
    SELECT symbol, cluster,
        CASE WHEN n <= 1 OR b IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
    FROM per_point
),
k AS (SELECT count(*) AS clusters FROM sizes)
SELECT cluster, count(*) AS companies, CASE WHEN (SELECT clusters FROM k) < 2 THEN NULL ELSE avg(s) END AS mean_silhouette
FROM s GROUP BY cluster
UNION ALL
SELECT NULL, count(*), CASE WHEN (SELECT clusters FROM k) < 2 THEN NULL ELSE avg(s) END FROM s

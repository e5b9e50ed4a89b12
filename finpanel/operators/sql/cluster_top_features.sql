-- needs: profiles
WITH assigned AS (SELECT p.*, s.cluster FROM points p JOIN stored_clusters s USING (symbol)),
longp AS (UNPIVOT assigned ON roa, roe, gross_margin, net_profit_margin, revenue_growth, net_income, gross_profit,
          debt_ratio, current_ratio, revenue INTO NAME feature VALUE v),
per AS (SELECT cluster, feature, sum(v) AS s, count(*) AS n FROM longp GROUP BY cluster, feature),
tot AS (SELECT feature, sum(s) AS ts, sum(n) AS tn FROM per GROUP BY feature),
gaps AS (
    SELECT per.cluster, per.feature, per.s / per.n AS cluster_mean,
        abs(per.s / per.n - (tot.ts - per.s) / (tot.tn - per.n)) AS gap
    FROM per JOIN tot USING (feature) WHERE tot.tn - per.n > 0
)
SELECT cluster, rank, feature, cluster_mean FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY cluster ORDER BY gap DESC, feature) AS INTEGER) AS rank FROM gaps
) WHERE rank <= 5

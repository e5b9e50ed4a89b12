-- needs: profiles
SELECT s.cluster, count(*) AS companies
FROM cluster_profiles p JOIN stored_clusters s USING (symbol) GROUP BY s.cluster

-- needs: profiles
SELECT * FROM cluster_profiles

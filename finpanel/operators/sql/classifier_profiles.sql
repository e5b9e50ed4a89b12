-- needs: profiles
SELECT * FROM classifier_profiles

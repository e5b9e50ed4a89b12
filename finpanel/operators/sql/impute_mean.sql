-- needs: profiles
SELECT * FROM points

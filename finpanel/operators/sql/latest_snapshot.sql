-- needs: latest
SELECT * FROM latest

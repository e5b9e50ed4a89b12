-- needs: panel
SELECT DISTINCT symbol FROM panel

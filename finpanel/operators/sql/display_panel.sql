-- needs: display
SELECT * FROM display

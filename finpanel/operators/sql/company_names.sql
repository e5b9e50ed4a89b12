-- needs: names
SELECT symbol, name FROM names

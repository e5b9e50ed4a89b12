-- needs: dated
SELECT * FROM dated_ratios

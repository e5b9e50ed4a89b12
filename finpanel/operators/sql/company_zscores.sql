-- needs: zscores
SELECT symbol, block, year, metric, z FROM zscores

-- needs: display
SELECT symbol, year, bz AS z, batch_score AS health_score FROM batch_scores

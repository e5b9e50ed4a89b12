-- needs: health
SELECT symbol, year, z, health_score, risk_level FROM health

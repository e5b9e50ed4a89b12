-- needs: training
SELECT * FROM training

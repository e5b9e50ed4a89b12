-- needs: dated
SELECT symbol, date, revenue, profit, assets, liabilities FROM dated_typed

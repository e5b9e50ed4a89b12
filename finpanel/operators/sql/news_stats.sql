-- needs: news
SELECT * FROM news_stats

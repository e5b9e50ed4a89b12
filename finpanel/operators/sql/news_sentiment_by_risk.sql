-- needs: health, news
SELECT coalesce(h.risk_level, 'Unscorable') AS risk_level, count(*) AS companies,
    count(n.symbol) AS with_news, coalesce(sum(n.news_sentiment_score_count), 0)::BIGINT AS articles,
    avg(n.news_sentiment_score_mean) AS mean_sentiment
FROM health h LEFT JOIN news_stats n USING (symbol)
GROUP BY coalesce(h.risk_level, 'Unscorable')

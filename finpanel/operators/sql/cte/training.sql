-- needs: dated, news
-- Dated ratios with news statistics and the two rule labels.
training AS (
    SELECT d.*, n.news_sentiment_score_mean, n.news_sentiment_score_std, n.news_sentiment_score_count,
        n.news_date_min, n.news_date_max,
        CASE WHEN coalesce(d.current_ratio > 1.5 AND d.debt_to_equity < 2 AND d.return_on_assets > 0.05 AND d.profit_margin > 0.1, false) THEN 1 ELSE 0 END AS is_healthy,
        CASE WHEN coalesce(d.profit_margin > 0.5, false) OR coalesce(d.asset_turnover > 10, false) OR coalesce(n.news_sentiment_score_std > 2, false) THEN 1 ELSE 0 END AS is_fraud
    FROM dated_ratios d LEFT JOIN news_stats n USING (symbol)
)

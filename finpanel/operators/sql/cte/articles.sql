-- needs: news
-- One row per article: the earliest crawl, then the greater title, then summary (nulls lowest).
articles AS (
    SELECT article_id, symbol, title, date, summary, url, crawled_date, sentiment_score, published_at FROM news_parsed
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY crawled_date ASC, title IS NOT NULL DESC, title DESC,
        summary IS NOT NULL DESC, summary DESC) = 1
),
article_stats AS (
    SELECT symbol,
        avg(sentiment_score) AS news_sentiment_score_mean,
        stddev_samp(sentiment_score) AS news_sentiment_score_std,
        count(sentiment_score) AS news_sentiment_score_count,
        min(published_at) AS news_date_min,
        max(published_at) AS news_date_max
    FROM articles GROUP BY symbol
)

-- Per-company news statistics over every news row.
news_parsed AS (
    SELECT *, coalesce(
        try_strptime(regexp_replace(date, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '%d/%m/%Y %H:%M'),
        CASE WHEN regexp_matches(regexp_replace(date, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN try_strptime(regexp_replace(date, '^[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+|[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '%Y-%m-%d') END
    ) AS published_at
    FROM news_items
),
news_stats AS (
    SELECT symbol,
        avg(sentiment_score) AS news_sentiment_score_mean,
        stddev_samp(sentiment_score) AS news_sentiment_score_std,
        count(sentiment_score) AS news_sentiment_score_count,
        min(published_at) AS news_date_min,
        max(published_at) AS news_date_max
    FROM news_parsed GROUP BY symbol
)

-- needs: training
WITH z AS (
SELECT * FROM (WITH s AS (
    SELECT avg(current_ratio) m1, stddev_pop(current_ratio) s1, avg(debt_to_equity) m2, stddev_pop(debt_to_equity) s2,
        avg(return_on_assets) m3, stddev_pop(return_on_assets) s3, avg(return_on_equity) m4, stddev_pop(return_on_equity) s4,
        avg(profit_margin) m5, stddev_pop(profit_margin) s5, avg(asset_turnover) m6, stddev_pop(asset_turnover) s6,
        avg(news_sentiment_score_mean) m7, stddev_pop(news_sentiment_score_mean) s7,
        avg(news_sentiment_score_std) m8, stddev_pop(news_sentiment_score_std) s8,
        avg(news_sentiment_score_count::DOUBLE) m9, stddev_pop(news_sentiment_score_count::DOUBLE) s9
    FROM training
)
SELECT symbol, date,
    CASE WHEN s1 = 0 THEN 0.0 ELSE (current_ratio - m1) / s1 END * (CASE WHEN current_ratio IS NULL THEN NULL ELSE 1 END) AS current_ratio,
    CASE WHEN debt_to_equity IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (debt_to_equity - m2) / s2 END AS debt_to_equity,
    CASE WHEN return_on_assets IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (return_on_assets - m3) / s3 END AS return_on_assets,
    CASE WHEN return_on_equity IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (return_on_equity - m4) / s4 END AS return_on_equity,
    CASE WHEN profit_margin IS NULL THEN NULL WHEN s5 = 0 THEN 0.0 ELSE (profit_margin - m5) / s5 END AS profit_margin,
    CASE WHEN asset_turnover IS NULL THEN NULL WHEN s6 = 0 THEN 0.0 ELSE (asset_turnover - m6) / s6 END AS asset_turnover,
    CASE WHEN news_sentiment_score_mean IS NULL THEN NULL WHEN s7 = 0 THEN 0.0 ELSE (news_sentiment_score_mean - m7) / s7 END AS news_sentiment_score_mean,
    CASE WHEN news_sentiment_score_std IS NULL THEN NULL WHEN s8 = 0 THEN 0.0 ELSE (news_sentiment_score_std - m8) / s8 END AS news_sentiment_score_std,
    CASE WHEN news_sentiment_score_count IS NULL THEN NULL WHEN s9 = 0 THEN 0.0 ELSE (news_sentiment_score_count - m9) / s9 END AS news_sentiment_score_count,
    is_healthy, is_fraud
FROM training, s
))
SELECT * REPLACE (
    CASE WHEN coalesce(current_ratio > 1.5 AND debt_to_equity < 2 AND return_on_assets > 0.05 AND profit_margin > 0.1, false) THEN 1 ELSE 0 END AS is_healthy,
    CASE WHEN coalesce(profit_margin > 0.5, false) OR coalesce(asset_turnover > 10, false) OR coalesce(news_sentiment_score_std > 2, false) THEN 1 ELSE 0 END AS is_fraud)
FROM z

"""Column names and schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve statement amounts of the company-year panel, in panel order.
AMOUNTS = [
    "revenue",
    "cost_of_goods_sold",
    "gross_profit",
    "financial_profit",
    "other_profit",
    "profit_before_tax",
    "net_income",
    "current_assets",
    "total_assets",
    "current_liabilities",
    "total_debt",
    "equity",
]

# The seven ratios of the panel, in panel order.
RATIOS = [
    "roa",
    "roe",
    "debt_ratio",
    "current_ratio",
    "gross_margin",
    "net_profit_margin",
    "revenue_growth",
]

PANEL_METRICS = AMOUNTS + RATIOS
PANEL_COLUMNS = ["symbol", "year"] + PANEL_METRICS

# The six core ratios (the panel ratios without growth).
CORE_RATIOS = RATIOS[:6]

# The ten model features, in model order.
FEATURES = [
    "roa",
    "roe",
    "gross_margin",
    "net_profit_margin",
    "revenue_growth",
    "net_income",
    "gross_profit",
    "debt_ratio",
    "current_ratio",
    "revenue",
]

# Amounts the display panel fills with 0 when missing.
DISPLAY_FILLED = [
    "revenue",
    "gross_profit",
    "net_income",
    "total_assets",
    "total_debt",
    "current_assets",
    "current_liabilities",
    "equity",
]

# Ratios of a dated statement (flow of the health and fraud models).
DATED_RATIOS = [
    "current_ratio",
    "debt_to_equity",
    "return_on_assets",
    "return_on_equity",
    "profit_margin",
    "asset_turnover",
]

NEWS_STATS = [
    "news_sentiment_score_mean",
    "news_sentiment_score_std",
    "news_sentiment_score_count",
    "news_date_min",
    "news_date_max",
]

COMPANY_TYPES = ["Healthy", "Normal", "Risky"]
RISK_LEVELS = ["Low", "Moderate", "High"]

STATEMENT_LINES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("crawled_date", T.DateType()),
        T.StructField("line_no", T.LongType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)

NEWS_ITEMS = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("crawled_date", T.DateType()),
        T.StructField("sentiment_score", T.DoubleType()),
    ]
)

DATED_STATEMENTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("revenue", T.StringType()),
        T.StructField("profit", T.StringType()),
        T.StructField("assets", T.StringType()),
        T.StructField("liabilities", T.StringType()),
    ]
)


def panel_schema() -> T.StructType:
    fields = [T.StructField("symbol", T.StringType()), T.StructField("year", T.IntegerType())]
    fields += [T.StructField(m, T.DoubleType()) for m in PANEL_METRICS]
    return T.StructType(fields)

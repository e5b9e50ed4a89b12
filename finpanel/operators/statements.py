"""Statement lines: amount cleaning, label mapping, first-line dedupe, validation.

Statement lines are the yearly facts as crawled: one row per (label, year) cell,
with `line_no` giving file order. Labels vary in case, padding, NFD spelling
and suffixes, so mapping normalises them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.amounts import lenient_amount, strict_amount
from finpanel.functions.text import nfc, unicode_trim

# Ordered label keywords (lower-case, NFC) and the metric each one names; the
# first keyword a label contains wins.
METRIC_KEYWORDS = [
    ("doanh thu", "revenue"),
    ("giá vốn", "cost_of_goods_sold"),
    ("lợi nhuận gộp", "gross_profit"),
    ("lợi nhuận tài chính", "financial_profit"),
    ("lợi nhuận khác", "other_profit"),
    ("lợi nhuận trước thuế", "profit_before_tax"),
    ("lợi nhuận sau thuế", "net_income"),
    ("tài sản lưu động", "current_assets"),
    ("tổng tài sản", "total_assets"),
    ("nợ ngắn hạn", "current_liabilities"),
    ("tổng nợ", "total_debt"),
    ("vốn chủ sở hữu", "equity"),
]

# Totals that a statement reports, and the parts that must add up to them.
STATEMENT_TOTALS = {
    "balance": ("total_assets", ("total_debt", "equity")),
    "gross": ("revenue", ("cost_of_goods_sold", "gross_profit")),
}
NET_REVENUE = "doanh thu thuần"
TOTALS_TOLERANCE = 0.001

# Exact statement labels (NFC, trimmed, case kept) and the metric each names;
# parent-company profit is kept apart from net income.
METRIC_LABELS = {
    "revenue": [
        "Doanh thu",
        "Doanh thu bán hàng",
        "Doanh thu thuần",
        "Doanh thu bán hàng và CCDV",
        "Doanh thu thuần HĐKD bảo hiểm",
        "Doanh thu thuần hoạt động kinh doanh bảo hiểm",
        "Doanh thu thuần hoạt động kinh doanh",
        "Doanh thu thuần từ hoạt động kinh doanh",
        "Doanh thu thuần từ hoạt động kinh doanh bảo hiểm",
    ],
    "cost_of_goods_sold": ["Giá vốn hàng bán"],
    "gross_profit": ["Lợi nhuận gộp", "Lợi nhuận gộp về BH và CCDV"],
    "financial_profit": ["Lợi nhuận tài chính"],
    "other_profit": ["Lợi nhuận khác"],
    "profit_before_tax": ["Tổng lợi nhuận trước thuế"],
    "net_income": ["Lợi nhuận sau thuế"],
    "parent_company_profit": ["Lợi nhuận sau thuế của công ty mẹ"],
    "current_assets": ["Tổng tài sản lưu động ngắn hạn"],
    "total_assets": ["Tổng tài sản"],
    "current_liabilities": ["Nợ ngắn hạn"],
    "total_debt": ["Tổng nợ"],
    "equity": ["Vốn chủ sở hữu"],
}


def keyword_metric(label: Column) -> Column:
    """Metric name of a label by ordered keyword match, null when none matches."""
    lowered = F.lower(nfc(label))
    expr = None
    for keyword, name in METRIC_KEYWORDS:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def exact_metric(label: Column) -> Column:
    """Metric name of a label by exact match against `METRIC_LABELS`."""
    normalised = unicode_trim(nfc(label))
    expr = None
    for name, labels in METRIC_LABELS.items():
        cond = normalised.isin(labels)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def clean_amounts_strict(lines: DataFrame) -> DataFrame:
    """One row per line: line_no, value and its strict amount (null if not a number)."""
    return lines.select("line_no", "value", strict_amount(F.col("value")).alias("amount"))


def clean_amounts_lenient(lines: DataFrame) -> DataFrame:
    """One row per line: line_no, value and its lenient amount (junk is 0)."""
    return lines.select("line_no", "value", lenient_amount(F.col("value")).alias("amount"))


def map_metric_keywords(lines: DataFrame) -> DataFrame:
    """Lines whose label names a panel metric, with that metric_name."""
    return (
        lines.select("line_no", "symbol", "year", "metric", keyword_metric(F.col("metric")).alias("metric_name"))
        .where(F.col("metric_name").isNotNull())
    )


def map_metric_exact(lines: DataFrame) -> DataFrame:
    """Lines whose label is exactly one of the known labels, with its metric_name."""
    return (
        lines.select("line_no", "symbol", "year", "metric", exact_metric(F.col("metric")).alias("metric_name"))
        .where(F.col("metric_name").isNotNull())
    )


def dedupe_first_lines(lines: DataFrame) -> DataFrame:
    """One amount per (symbol, metric_name, year): the first line in file order.

    The first line wins even when its amount is 0 or junk and later crawls
    restate it. `min_by` aggregates partially before the shuffle, so a company
    with very many repeated crawls does not pile its raw lines onto one task.
    """
    mapped = lines.select(
        "symbol",
        "year",
        "line_no",
        keyword_metric(F.col("metric")).alias("metric_name"),
        lenient_amount(F.col("value")).alias("amount"),
    )
    first = mapped.groupBy("symbol", "metric_name", "year").agg(
        F.min_by("amount", "line_no").alias("amount"),
        F.min("line_no").alias("line_no"),
    )
    # Unmapped labels are dropped after the aggregate so each label is
    # normalised once.
    return first.where(F.col("metric_name").isNotNull()).select("symbol", "metric_name", "year", "amount", "line_no")


def quarantine_statement_lines(lines: DataFrame) -> DataFrame:
    """Every line with a validation reason and status.

    reason is the first that applies: 'null_value', 'unparsable_value' (strict
    parse fails), 'unmapped_metric' (no keyword), else null; status is 'valid'
    or 'quarantined'. Rows are judged one by one, so a bad row never removes
    other rows of its company.
    """
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(strict_amount(F.col("value")).isNull(), F.lit("unparsable_value"))
        .when(keyword_metric(F.col("metric")).isNull(), F.lit("unmapped_metric"))
    )
    return lines.select(
        "symbol", "metric", "year", "value", "crawled_date", "line_no", reason.alias("reason")
    ).withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))


def quarantine_counts(checked: DataFrame) -> DataFrame:
    """Valid and quarantined line counts per company."""
    return checked.groupBy("symbol").agg(
        F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_if(F.col("status") == "quarantined").alias("quarantined"),
    )


def label_years(lines: DataFrame) -> DataFrame:
    """Distinct fiscal years per company, newest first: the year column plus
    every 'năm YYYY' written in a (lower-cased) label."""
    from_labels = F.regexp_extract_all(F.lower(nfc(F.col("metric"))), F.lit(r"(?U)năm\s+([0-9]{4})"), 1)
    years = lines.select(
        "symbol",
        F.array_union(
            F.coalesce(F.array(F.col("year")), F.array().cast("array<int>")),
            F.transform(from_labels, lambda y: y.cast("int")),
        ).alias("ys"),
    )
    exploded = years.select("symbol", F.explode_outer("ys").alias("y"))
    return exploded.groupBy("symbol").agg(
        F.sort_array(F.collect_set("y"), asc=False).alias("years")
    )


def statement_restatements(lines: DataFrame) -> DataFrame:
    """Statement cells whose amount was restated between crawls.

    Per (symbol, metric label as stored, year): the first and latest crawl
    dates, the amount of the earliest crawl's first line and of the latest
    crawl's first line (strict parse), and how many distinct amounts were
    crawled. Only cells crawled with at least two distinct non-null amounts
    are kept. One aggregate, reduced map-side before the shuffle.
    """
    df = lines.select(
        "symbol", "metric", "year", "crawled_date", "line_no", strict_amount(F.col("value")).alias("amount")
    ).where(F.col("amount").isNotNull())
    first_key = F.struct(F.col("crawled_date"), F.col("line_no"))
    last_key = F.struct(F.col("crawled_date"), (-F.col("line_no")).alias("neg_line"))
    agg = df.groupBy("symbol", "metric", "year").agg(
        F.min("crawled_date").alias("first_crawled"),
        F.max("crawled_date").alias("last_crawled"),
        F.min_by("amount", first_key).alias("first_amount"),
        F.max_by("amount", last_key).alias("last_amount"),
        F.count_distinct("amount").alias("distinct_amounts"),
    )
    return agg.where(F.col("distinct_amounts") > 1)


def statement_totals(lines: DataFrame) -> DataFrame:
    """Every total of every crawled statement beside the sum of its parts.

    A statement is what one crawl found for a company and year. Revenue is net revenue only,
    as gross revenue holds deductions that are no part of cost and profit. Each amount is
    that of the statement's first line for it; totals that lack an amount are left out.
    `failed` tells totals that differ from their parts by more than a thousandth.
    """
    name = keyword_metric(F.col("metric"))
    net = F.lower(nfc(F.col("metric"))).contains(NET_REVENUE)
    named = lines.select(
        "symbol", "year", "crawled_date", "line_no", strict_amount(F.col("value")).alias("amount"),
        F.when((name != "revenue") | net, name).alias("name"),
    )
    needed = dict.fromkeys(m for total, parts in STATEMENT_TOTALS.values() for m in (total, *parts))
    first = [F.min_by("amount", F.when(F.col("name") == m, F.col("line_no"))).alias(m) for m in needed]
    statements = named.groupBy("symbol", "year", "crawled_date").agg(*first)
    checks = [
        F.struct(F.lit(check).alias("check_name"), F.col(total).alias("reported"), (F.col(a) + F.col(b)).alias("computed"))
        for check, (total, (a, b)) in STATEMENT_TOTALS.items()
    ]
    found = statements.select("symbol", "year", "crawled_date", F.inline(F.array(*checks)))
    found = found.where("reported is not null and computed is not null").withColumn("difference", F.col("reported") - F.col("computed"))
    allowed = TOTALS_TOLERANCE * F.greatest(F.abs("reported"), F.abs("computed"))
    return found.withColumn("failed", F.abs("difference") > allowed)

"""File layouts: per-company statement CSVs, metric-by-year matrices, the
cluster assignment CSV, published CSV / JSON documents and raw-folder scans.

Files named after companies are written by `named_files`. Reading back takes the symbol
from the file name, and columns by the names in each file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.schema import PANEL_COLUMNS, PANEL_METRICS
from finpanel.sources.csv_files import EXACT, FolderScan, column_names, csv_line, decoded, read_csv_by_name, scan_csv_folder
from finpanel.sources.named_files import write_named_files

STATEMENT_FILES = "financial_data_"
STATEMENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("crawled_date", T.DateType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


# ---- one CSV per company --------------------------------------------------------------------


def write_csv_per_company(df: DataFrame, out_dir: str, prefix: str) -> None:
    """Any table with `symbol` and `_order` as `<prefix><symbol>.csv` files, one
    per company, rows in `_order`, header included."""
    columns = [c for c in df.columns if c != "_order"]
    name = F.concat(F.lit(prefix), F.coalesce("symbol", F.lit("")), F.lit(".csv"))
    header = F.lit(",".join(columns))
    lines = df.select(name.alias("file"), F.col("_order").alias("order"), header.alias("header"), csv_line(columns).alias("line"))
    write_named_files(lines, out_dir)


def write_statement_files(lines: DataFrame, out_dir: str) -> None:
    """Write statement lines as `financial_data_<symbol>.csv`, one per company,
    header symbol, metric, year, value, crawled_date, rows in line_no order."""
    ordered = lines.select("symbol", "metric", "year", "value", "crawled_date", F.col("line_no").alias("_order"))
    write_csv_per_company(ordered, out_dir, STATEMENT_FILES)


def company_of(file: Column, prefix: str = STATEMENT_FILES) -> Column:
    """The symbol in a file name."""
    return F.regexp_extract(file, rf"^{prefix}(.*)\.csv$", 1)


def read_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `financial_data_<symbol>.csv` files: symbol from the file name,
    line_no = row position in its file."""
    rows = read_csv_by_name(spark, folder, STATEMENT_FILE_SCHEMA, f"{STATEMENT_FILES}*.csv")
    return rows.select(company_of(F.col("_file")).alias("symbol"), "metric", "year", "value", "crawled_date", F.col("_row").alias("line_no"))


def scan_statement_files(spark: SparkSession, folder: str) -> FolderScan:
    """All `financial_data_<symbol>.csv` files that can be read, as statement lines, and
    (symbol, lines, reason) for every file: why it could not be read, or null."""
    found = scan_csv_folder(spark, folder, STATEMENT_FILE_SCHEMA, ("year", "metric", "value"), f"{STATEMENT_FILES}*.csv")
    lines = found.rows.select(company_of(F.col("_file")).alias("symbol"), "metric", "year", "value", "crawled_date", F.col("_row").alias("line_no"))
    return FolderScan(lines, found.files.select(company_of(F.col("file")).alias("symbol"), "lines", "reason"))


# ---- metric-by-year matrices ----------------------------------------------------------------


def _num_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def write_matrices(lines: DataFrame, out_dir: str, prefix: str) -> None:
    name = F.concat(F.lit(prefix), "symbol", F.lit(".csv"))
    no_header = F.lit(None).cast("string")  # the first line is one, and differs by company
    write_named_files(lines.select(name.alias("file"), F.col("_order").alias("order"), no_header.alias("header"), F.col("value").alias("line")), out_dir)


def write_metric_matrices(panel: DataFrame, out_dir: str) -> None:
    """One `<symbol>.csv` per company: header a blank cell then the company's
    years ascending; one row per reported metric (panel order) with its values."""
    years = panel.groupBy("symbol").agg(F.array_sort(F.collect_list("year")).alias("_years"))
    header = years.select(
        "symbol", F.concat(F.lit(","), F.array_join(F.transform("_years", lambda y: y.cast("string")), ",")).alias("value"), F.lit(-1).alias("_order")
    )
    entries = [F.struct(F.lit(i).alias("i"), F.lit(m).alias("metric"), F.col(m).alias("v")) for i, m in enumerate(PANEL_METRICS)]
    long = panel.select("symbol", "year", F.inline(F.array(*entries)))
    per_metric = long.groupBy("symbol", "i", "metric").agg(
        F.array_sort(F.collect_list(F.struct("year", "v"))).alias("_pts"), F.count("v").alias("_n")
    )
    rows = per_metric.where(F.col("_n") > 0).select(
        "symbol",
        F.concat(F.col("metric"), F.lit(","), F.array_join(F.transform("_pts", lambda p: _num_text(p["v"])), ",")).alias("value"),
        F.col("i").alias("_order"),
    )
    write_matrices(header.unionByName(rows), out_dir, "")


def write_scaled_matrices(zscores: DataFrame, out_dir: str, prefix: str = "") -> None:
    """One `<prefix><symbol>.csv` per company of per-company z-scores: header a blank
    cell then the company's years twice (amount block, then ratio block); one
    row per metric the company reports, in panel order."""
    order = {m: i for i, m in enumerate(PANEL_METRICS)}
    metric_idx = F.create_map(*[x for m, i in order.items() for x in (F.lit(m), F.lit(i))])
    block_idx = F.when(F.col("block") == "amount", F.lit(0)).otherwise(F.lit(1))
    cols = zscores.groupBy("symbol").agg(
        F.array_sort(F.collect_set(F.struct(block_idx.alias("b"), F.col("year").alias("y")))).alias("_cols")
    )
    header = cols.select(
        "symbol",
        F.concat(F.lit(","), F.array_join(F.transform("_cols", lambda c: c["y"].cast("string")), ",")).alias("value"),
        F.lit(-1).alias("_order"),
    )
    per_metric = zscores.groupBy("symbol", "metric").agg(
        F.array_sort(F.collect_list(F.struct(block_idx.alias("b"), F.col("year").alias("y"), F.col("z").alias("v")))).alias("_pts")
    )
    rows = per_metric.select(
        "symbol",
        F.concat(F.col("metric"), F.lit(","), F.array_join(F.transform("_pts", lambda p: _num_text(p["v"])), ",")).alias("value"),
        metric_idx[F.col("metric")].alias("_order"),
    )
    write_matrices(header.unionByName(rows), out_dir, prefix)


def read_metric_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-company metric matrices back into the panel; years come from
    each file's own header, the symbol from its name."""
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    files = raw.select(
        F.regexp_extract(decoded(F.col("_metadata.file_name")), r"^(.*)\.csv$", 1).alias("symbol"),
        F.split(F.regexp_replace(F.col("value"), r"\n$", ""), "\n").alias("_lines"),
    )
    files = files.select("symbol", F.split(F.get(F.col("_lines"), 0), ",").alias("_hdr"), F.slice("_lines", F.lit(2), F.size("_lines")).alias("_rows"))
    rows = files.select("symbol", "_hdr", F.explode("_rows").alias("_row"))
    cells = rows.select(
        "symbol",
        F.get(F.split("_row", ","), 0).alias("metric"),
        F.posexplode(F.slice(F.split("_row", ","), F.lit(2), F.size(F.split("_row", ",")))).alias("_pos", "_val"),
        "_hdr",
    )
    cells = cells.select(
        "symbol",
        "metric",
        F.get(F.col("_hdr"), F.col("_pos") + 1).cast("int").alias("year"),
        F.when(F.col("_val") != "", F.col("_val").cast("double")).alias("v"),
    )
    aggs = [F.max(F.when(F.col("metric") == m, F.col("v"))).alias(m) for m in PANEL_METRICS]
    return cells.groupBy("symbol", "year").agg(*aggs).select(*PANEL_COLUMNS)


# ---- cluster assignment CSV -----------------------------------------------------------------

ASSIGNMENT_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("cluster", T.IntegerType())])


def write_assignment_csv(assignments: DataFrame, path: str) -> None:
    """Assignments as CSV with the header line ',0' and rows 'symbol,cluster'."""
    (
        assignments.select(F.col("symbol").alias(""), F.col("cluster").alias("0"))
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )


def read_assignment_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ASSIGNMENT_SCHEMA).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("multiLine", True).csv(path)


# ---- raw folder scan ------------------------------------------------------------------------


def read_union_by_name(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """All files matching `pattern`, unioned by column name (missing columns null). Values
    stay text. No file gives a table without columns."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in column_names(spark, folder, pattern)])
    return read_csv_by_name(spark, folder, schema, pattern).drop("_file", "_row")


def scan_prefixed_union(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The directory (`companies*.csv`), every `financial_statements_*` file and
    every `news_*` file of one raw folder, each kind unioned by column name."""
    return {
        "companies": read_union_by_name(spark, folder, "companies*.csv"),
        "statements": read_union_by_name(spark, folder, "financial_statements_*"),
        "news": read_union_by_name(spark, folder, "news_*"),
    }


# ---- published documents --------------------------------------------------------------------


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Text comes back as it was written: an empty text is quoted, a null is not."""
    df.write.options(**EXACT, header=True, lineSep="\n").csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The CSV files at `path`, whatever the order of their columns."""
    return read_csv_by_name(spark, path, schema).drop("_file", "_row")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def read_published(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """A published CSV or JSON folder read with a fixed schema, columns found by name; a
    folder that does not exist reads as an empty table of that schema."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_exact_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).json(path)

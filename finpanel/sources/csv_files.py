"""CSV files whose columns are found by name, file by file.

Spark maps CSV columns by position, which mixes them up where files have different
layouts. Here each task takes the header of every file that it reads and puts the columns
in their places; the driver opens no file.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.session import ship_package, small_files, work_dir

# Text comes back as it was written: an empty text is quoted, a null is not, and reading has
# a null marker that no text holds.
EXACT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
READING = {**EXACT, "header": False, "multiLine": True, "nullValue": "\ue000null\ue000"}
# Columns that a file may have beside those asked for.
SPARE = 48
# Spark's CSV reader needs milliseconds for each file that it opens. A folder's files of up to
# this many bytes are parsed whole instead.
WHOLE_FILE = 8 << 20
ROWS_PER_BATCH = 10_000


def files_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[str | None], pa.RecordBatch]]:
    """(file, number of the first row, header, rows) for the rows of each file in each batch.
    The last column names the file, and its first row is the header. Files aren't split, and
    their rows come in order."""
    path, row, header = None, 0, []
    for batch in batches:
        paths = batch.column(batch.num_columns - 1).to_pylist()
        start = 0
        while start < len(paths):
            end = start + 1
            while end < len(paths) and paths[end] == paths[start]:
                end += 1
            part = batch.slice(start, end - start)
            if paths[start] != path:
                path, row = paths[start], 0
                header = [column[0].as_py() for column in part.columns[:-1]]
                if header[-1] is not None:
                    raise ValueError(f"{path} has more than {len(header) - 1} columns")
                header[0] = (header[0] or "").removeprefix("\ufeff")
                part = part.slice(1)
            yield path, row, header, part
            row += part.num_rows
            start = end


def _raw(spark: SparkSession, folder: str, pattern: str | None, width: int, skip_broken: bool) -> DataFrame:
    # A row of another width than the schema costs the reader an exception, unless columns are
    # pruned. So the schema has one more column, which is never read.
    columns = [f"_c{i}" for i in range(width + 2)]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    reader = spark.read.schema(schema).options(**READING, columnPruning=True, ignoreCorruptFiles=skip_broken)
    reader = reader.option("pathGlobFilter", pattern) if pattern else reader
    return reader.csv(folder).select(*columns[:-1], F.col("_metadata.file_path"))


def records(content: bytes) -> list[list[str | None]] | None:
    """The records of a CSV file as Spark's reader gives them, or None where the two might
    differ: broken quotes, mixed line ends, other encodings, very long values."""
    ends = content.count(b"\r")
    if b"\0" in content or ends and not ends == content.count(b"\n") == content.count(b"\r\n"):
        return None
    try:
        text = io.StringIO(content.decode("utf-8-sig").replace("\r\n", "\n"), newline="")
        return [record for record in csv.reader(text, quoting=csv.QUOTE_NOTNULL, strict=True) if record]
    except (UnicodeDecodeError, csv.Error):
        return None


def file_name(path: str) -> str:
    return unquote(unquote(path.rpartition("/")[2]))  # the path's own encoding, then the name's


def _rows(raw: DataFrame, names: list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """(file, row, missing, and `names` as text). Each file gives a row numbered -1, which tells
    the first required column that it lacks, and then its data unless it lacks one."""
    ship_package(raw.sparkSession)

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["_file", "_row", "_missing", *names]
        for path, first, header, part in files_of(batches):
            file = file_name(path)
            missing = next((name for name in required if name not in header), None)
            if first == 0:
                yield pa.record_batch([pa.array([file]), pa.array([-1]), pa.array([missing], pa.string()), *[pa.nulls(1, pa.string())] * len(names)], names=fields)
            if missing is None:
                n = part.num_rows
                found = [part.column(header.index(name)) if name in header else pa.nulls(n, pa.string()) for name in names]
                yield pa.record_batch([pa.array([file] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.nulls(n, pa.string()), *found], names=fields)

    text = [T.StructField(name, T.StringType()) for name in names]
    schema = T.StructType([T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType()), T.StructField("_missing", T.StringType()), *text])
    return raw.mapInArrow(by_name, schema)


def _whole_files(listing: DataFrame, names: list[str], required: tuple[str, ...]) -> DataFrame:
    """As `_rows`, from files of up to `WHOLE_FILE` bytes. A file that `records` leaves open
    gives one row only, with its path as `_left`."""
    ship_package(listing.sparkSession)
    text = [T.StructField(name, T.StringType()) for name in ("_missing", "_left", *names)]
    schema = T.StructType([T.StructField("_file", T.StringType()), T.StructField("_row", T.LongType()), *text])

    def by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), *[pa.string()] * len(text)]
        columns: list[list] = [[] for _ in types]

        def batch_of() -> pa.RecordBatch:
            made = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=schema.fieldNames())
            for column in columns:
                column.clear()
            return made

        def add(*values: list) -> None:
            for column, new in zip(columns, values):
                column.extend(new)

        for batch in batches:
            for path, content in zip(*batch.columns):
                path, found = path.as_py(), records(content.as_py())
                file, nothing = file_name(path), [[None]] * len(names)
                if found is None:
                    add([file], [-1], [None], [path], *nothing)
                elif found:
                    header, data = found[0], found[1:]
                    missing = next((name for name in required if name not in header), None)
                    add([file], [-1], [missing], [None], *nothing)
                    if missing is None:
                        places, none = [header.index(name) if name in header else len(header) for name in names], [None] * len(data)
                        cells = [[row[i] if i < len(row) else None for row in data] if i < len(header) else none for i in places]
                        add([file] * len(data), range(len(data)), none, none, *cells)
                if len(columns[0]) >= ROWS_PER_BATCH:
                    yield batch_of()
        yield batch_of()

    return listing.where(F.col("length") <= WHOLE_FILE).select("_metadata.file_path", "content").mapInArrow(by_name, schema)


def decoded(name: Column) -> Column:
    """A file's name without percent-encoding."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def csv_line(columns: list[str]) -> Column:
    """These columns as a line of a CSV file."""
    return F.to_csv(F.struct(*columns), {k: str(v).lower() if isinstance(v, bool) else v for k, v in EXACT.items()})


def typed(rows: DataFrame, schema: T.StructType) -> list:
    return [rows[f"`{field.name}`"].try_cast(field.dataType).alias(field.name) for field in schema]


def read_csv_by_name(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None) -> DataFrame:
    """`_file` (its name), `_row` (from 0) and the columns of `schema` of every data row of the
    CSV files in `folder`. A column that a file lacks is null there, as is a value that
    isn't of its type; columns beside those of `schema` are left out."""
    rows = _rows(_raw(spark, folder, pattern, len(schema) + SPARE, skip_broken=False), schema.fieldNames())
    return rows.where("_row >= 0").select("_file", "_row", *typed(rows, schema))


def column_names(spark: SparkSession, folder: str, pattern: str | None = None, most: int = 500) -> list[str]:
    """All column names in the headers of the CSV files in `folder`, of up to `most` columns."""
    ship_package(spark)

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[str] = set()
        for _, first, header, _ in files_of(batches):
            new = {name for name in header if name} - known if first == 0 else set()
            known |= new
            yield pa.record_batch([pa.array(sorted(new), pa.string())], names=["name"])

    found = _raw(spark, folder, pattern, most, skip_broken=False).mapInArrow(names, "name string")
    return sorted(r.name for r in found.distinct().collect())


def file_names(files: DataFrame) -> DataFrame:
    """(file) for all files that a DataFrame would read, those of 0 bytes included, which
    scans leave out. Names only, which Spark's file index keeps at the driver anyway; they
    don't pass through Python, which would fetch them one by one."""
    spark = files.sparkSession
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles())
    paths = spark._jsparkSession.createDataset(paths, jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(paths.toDF(), spark).select(decoded(decoded(F.regexp_extract("value", "[^/]*$", 0))).alias("file"))


@dataclass(frozen=True)
class FolderScan:
    """`rows` as of `read_csv_by_name`, and `files` (file, lines, reason): one row for each
    file in the folder, `reason` being null if it was read."""

    rows: DataFrame
    files: DataFrame


def scan_csv_folder(spark: SparkSession, folder: str, schema: T.StructType, required: tuple[str, ...] = (), pattern: str | None = None) -> FolderScan:
    """Read all CSV files that can be read, and tell why the others can't.

    A file is `empty`, lacks a `required` column (`no_<column>`), or is `unreadable`: its
    store gives an error before the first row. None stops or changes the others. What was read
    is kept as a table in the shared work folder.
    """
    path = work_dir(spark, "csv_folder")
    listing = spark.read.format("binaryFile").options(ignoreCorruptFiles=True, **({"pathGlobFilter": pattern} if pattern else {})).load(folder)
    names = schema.fieldNames()
    whole = _whole_files(listing, names, required)
    with small_files(spark):
        listing.select(decoded(F.regexp_extract("path", "[^/]*$", 0)).alias("file"), "length").write.parquet(f"{path}/sizes")
        filled = spark.read.schema("file string, length long").parquet(f"{path}/sizes")
        whole.write.parquet(f"{path}/rows")
        left = [r[0] for r in spark.read.schema(whole.schema).parquet(f"{path}/rows").where("_left is not null").select("_left").collect()]
        others = [F.col("_metadata.file_path").isin(*some) for some in batched(left, 2000)]
        if not filled.where(F.col("length") > WHOLE_FILE).isEmpty():
            others.append(F.col("_metadata.file_size") > WHOLE_FILE)
        if others:
            raw = _raw(spark, folder, pattern, len(schema) + SPARE, skip_broken=True)
            for chosen in others:
                _rows(raw.where(chosen), names, required).write.mode("append").parquet(f"{path}/rows")
    stored = spark.read.schema(whole.schema).parquet(f"{path}/rows").where("_left is null")
    seen = stored.groupBy(F.col("_file").alias("file")).agg(F.count_if(F.col("_row") >= 0).alias("lines"), F.max("_missing").alias("missing"))
    reason = F.when(F.col("length").isNull(), "empty").when(F.col("missing").isNotNull(), F.concat(F.lit("no_"), "missing")).when(F.col("lines").isNull(), "unreadable")
    files = file_names(listing).join(filled, "file", "left").join(seen, "file", "left").select("file", F.coalesce("lines", F.lit(0)).alias("lines"), reason.alias("reason"))
    return FolderScan(stored.where("_row >= 0").select("_file", "_row", *typed(stored, schema)), files)

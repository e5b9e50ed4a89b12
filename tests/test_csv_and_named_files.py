"""CSV files found by column name, and files named by the tasks that write them.

File contents below are made up for the tests; some are broken on purpose.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.operators.panel import unscaled_panel
from finpanel.operators.profiles import company_zscores
from finpanel.plans.files import run_process_statement_folder, run_write_raw_tables
from finpanel.sources import csv_files, named_files
from finpanel.sources import files as FL
from finpanel.sources import tables as T_
from tests.conftest import assert_same_rows

PAIR = T.StructType([T.StructField("net_income", T.DoubleType()), T.StructField("revenue", T.DoubleType()), T.StructField("note", T.StringType())])


def folder(spark, files=None):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/f-{uuid.uuid4().hex}"
    for name, content in (files or {}).items():
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{name}", "wb") as f:
            f.write(content if isinstance(content, bytes) else content.encode())
    return path


def test_columns_are_found_by_name_in_every_file(spark):
    path = folder(spark, {
        "a.csv": 'revenue,net_income,note\n1,2,"x, ""y""\nz"\n,4,""\n',
        "b.csv": "\ufeffnet_income,extra,revenue\n20,e,10\njunk,e,30\n",
        "c.csv": "",
        "d.csv": "note\n",
    })
    rows = csv_files.read_csv_by_name(spark, path, PAIR).orderBy("_file", "_row").collect()
    assert [tuple(r) for r in rows] == [
        ("a.csv", 0, 2.0, 1.0, 'x, "y"\nz'), ("a.csv", 1, 4.0, None, ""), ("b.csv", 0, 20.0, 10.0, None), ("b.csv", 1, None, 30.0, None),
    ]
    assert csv_files.column_names(spark, path) == ["extra", "net_income", "note", "revenue"]
    published = FL.read_published(spark, path, PAIR, "csv")
    assert published.schema == PAIR and published.agg(F.sum("revenue")).first()[0] == 41.0


def test_rows_keep_their_place_over_many_batches(spark):
    lines = [f"{i},{i * 2}" for i in range(25_000)]
    path = folder(spark, {"a.csv": "revenue,net_income\n" + "\n".join(lines), "b.csv": "net_income,revenue\n" + "\n".join(lines)})
    rows = csv_files.read_csv_by_name(spark, path, PAIR)
    wrong = rows.where("revenue != if(_file = 'a.csv', _row, 2 * _row) or net_income != if(_file = 'a.csv', 2 * _row, _row)")
    assert rows.count() == 50_000 and wrong.isEmpty()


def test_too_many_columns_are_an_error(spark):
    wide = ",".join(f"c{i}" for i in range(80))
    with pytest.raises(Exception, match="more than"):
        csv_files.read_csv_by_name(spark, folder(spark, {"a.csv": f"{wide}\n{wide}\n"}), PAIR).count()


def test_broken_files_are_skipped_and_listed(spark):
    good = "symbol,metric,year,value,crawled_date\nX,Tổng tài sản,2020,5,2024-01-01\nX,Tổng tài sản,2021,6,2024-01-01\n"
    files = {f"financial_data_C{i}.csv": good for i in range(9)} | {"financial_data_BAD.csv": good, "other.csv": "x"}
    path = folder(spark, files)
    with open(f"{path}/.financial_data_BAD.csv.crc", "wb") as f:  # a checksum that the content doesn't have
        f.write(b"crc\0\0\0\2\0" + b"\1\2\3\4")
    found = FL.scan_statement_files(spark, path)
    assert {r.symbol: (r.lines, r.reason) for r in found.files.collect()} == {f"C{i}": (2, None) for i in range(9)} | {"BAD": (0, "unreadable")}
    assert {r.symbol for r in found.rows.collect()} == {f"C{i}" for i in range(9)}


def test_a_folder_of_many_small_files_takes_few_tasks(spark):
    path = folder(spark, {f"{i}.csv": f"revenue\n{i}\n" for i in range(1000)})
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    found = csv_files.scan_csv_folder(spark, path, PAIR)
    assert found.rows.agg(F.sum("revenue")).first()[0] == 499_500 and found.files.where("lines = 1").count() == 1000
    assert len(found.rows.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == cost


@pytest.mark.parametrize("largest", [csv_files.WHOLE_FILE, 20])
def test_scanned_files_hold_what_the_csv_reader_gives(spark, monkeypatch, largest):
    monkeypatch.setattr(csv_files, "WHOLE_FILE", largest)
    contents = [
        'note,revenue\n"1,5 ""x""\nz",2\n"",\n,""\n', 'note,revenue\r\n"x\r\ny",3\r\n\r\n4,5', "note\r1\r", "note,revenue\n1\r,2\n3,4\r\n",
        '\ufeff"note","revenue"\n1,2\n', '\n\nnote,revenue\n\n  \n \t,1\n', 'note,revenue\nx"y,1\n "a" , 2 \n', 'note,revenue\n"x"y,2\n3,4\n',
        'note,revenue\n"x,2\n3,4\n', 'note,revenue\n"x" ,2\n', "note,revenue\n1\n1,2,3\n,\n", "note,revenue\n\0x,2\n", "note\n\xe9\n".encode("latin1"),
        f"note,revenue\n{'x' * 200_000},2\n", "note,revenue\nx\u2028y\x0bz\x85,2\n", "revenue,revenue,note\n1,2,#3\n",
        "note,revenue\n1,2\n" + ",".join(['"p\n""q"'] * 70) + "\n5,6\n",
    ]
    path = folder(spark, {f"{i} 100%25 [x].csv": content for i, content in enumerate(contents)})
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(csv_files.scan_csv_folder(spark, path, PAIR).rows) == rows(csv_files.read_csv_by_name(spark, path, PAIR))


def test_a_folder_becomes_panel_files(spark):
    header = "symbol,metric,year,value,crawled_date\n"
    asset = "X,Tổng tài sản,2020,5,2024-01-01\n"
    path = folder(spark, {
        "financial_data_A B.csv": header + asset * 2 + "X,Doanh thu,2021,7,2024-01-01\n",
        "financial_data_E.csv": "",
        "financial_data_H.csv": header,
        "financial_data_N.csv": header + "X,something else,2020,5,2024-01-01\n",
        "financial_data_Y.csv": "symbol,metric,value,crawled_date\nX,Tổng tài sản,5,2024-01-01\n",
    })
    run = run_process_statement_folder(spark, path)
    assert {tuple(r) for r in run.report.collect()} == {
        ("A B", "processed", None, 3, 2), ("E", "failed", "empty", 0, 0), ("H", "failed", "no_metric", 0, 0), ("N", "failed", "no_metric", 0, 0), ("Y", "failed", "no_year", 0, 0),
    }
    assert os.listdir(f"{run.out_dir}/scaled") == ["processed_A B.csv"]
    with open(f"{run.out_dir}/unscaled/A B.csv") as f:
        lines = f.read().splitlines()
    assert lines[:3] == [",2020,2021", "revenue,0.0,7.0", "total_assets,5.0,0.0"]


def test_files_named_by_their_rows(spark):
    rows = [("b/%é 1.txt", k, "h", f"line {k}") for k in range(3000)] + [("a.txt", 0, None, None), ("c.txt", 1, None, "x"), ("c.txt", 0, None, "é")]
    df = spark.createDataFrame(rows, "file string, order int, header string, line string").repartition(7)
    path = folder(spark)
    named_files.write_named_files(df, path)
    assert sorted(os.listdir(path)) == ["a.txt", "b%2F%25%C3%A9 1.txt", "c.txt"]
    read = lambda name: open(f"{path}/{name}", encoding="utf-8").read()
    assert read("a.txt") == "" and read("c.txt") == "é\nx\n"
    assert read("b%2F%25%C3%A9 1.txt").splitlines() == ["h", *[f"line {k}" for k in range(3000)]]
    assert not [f for f in os.listdir(os.path.dirname(path)) if f.startswith(os.path.basename(path) + "-")]


def test_a_failed_write_leaves_nothing(spark):
    df = spark.range(10).selectExpr("'a.txt' file", "id order", "'h' header", "if(id = 9, raise_error('made up'), 'x') line")
    path = folder(spark)
    with pytest.raises(Exception, match="made up"):
        named_files.write_named_files(df, path)
    assert not [f for f in os.listdir(os.path.dirname(path)) if f.startswith(os.path.basename(path))]


def test_crawl_outputs_are_saved_as_files(spark, small_tables_dir):
    path = folder(spark)
    counts = {r.kind: r.files for r in run_write_raw_tables(spark, small_tables_dir, path).collect()}
    lines = T_.statement_lines(spark, small_tables_dir)
    assert counts["statements"] == lines.select("symbol").distinct().count()
    assert counts["news"] == T_.news_items(spark, small_tables_dir).select("symbol").distinct().count()
    back = FL.read_statement_files(spark, f"{path}/statements")
    assert_same_rows(back.drop("line_no"), lines.drop("line_no").toPandas())
    news = csv_files.read_csv_by_name(spark, f"{path}/news", T_.news_items(spark, small_tables_dir).schema).drop("_file", "_row")
    assert_same_rows(news, T_.news_items(spark, small_tables_dir).toPandas())

"""File round trips and streaming jobs against their batch counterparts.

Statement rows below are made up for the test; some carry commas, quotes,
line breaks, nulls and empty text on purpose.
"""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from finpanel.operators.panel import unscaled_panel
from finpanel.operators.news import dedupe_articles, news_stats
from finpanel.sources import files as FL
from finpanel.sources import tables as T
from finpanel.streaming import jobs as SJ
from tests.conftest import assert_same_rows

D = datetime.date


def lines_df(spark):
    rows = [
        ("AB1", "Doanh thu thuần", 2021, "1,000", D(2024, 1, 1), 0),
        ("AB1", "Doanh thu thuần", 2022, '1,"2",3\n4', D(2024, 1, 1), 1),
        ("AB1", "Tổng tài sản", 2021, None, D(2024, 1, 1), 2),
        ("AB1", "Tổng tài sản", 2022, "", D(2024, 1, 1), 3),
        ("AB1", "Tổng tài sản", 2022, "", D(2024, 1, 1), 3),
        ("CD2", "Lợi nhuận sau thuế, mẹ", 2020, "-5", D(2024, 2, 1), 0),
        ("CD2", "Vốn chủ sở hữu", 2020, "7", D(2024, 3, 1), 1),
    ]
    return spark.createDataFrame(rows, "symbol string, metric string, year int, value string, crawled_date date, line_no long")


def scratch(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/t-{uuid.uuid4().hex}"


def test_statement_files_round_trip(spark):
    out = scratch(spark)
    lines = lines_df(spark)
    FL.write_statement_files(lines, f"{out}/files")
    names = sorted(f for f in os.listdir(f"{out}/files") if not f.startswith("."))
    assert names == ["financial_data_AB1.csv", "financial_data_CD2.csv"]
    back = FL.read_statement_files(spark, f"{out}/files").toPandas()
    cols = ["symbol", "metric", "year", "value", "crawled_date"]
    want = lines.toPandas().sort_values(["symbol", "line_no"], kind="stable")
    got = back.sort_values(["symbol", "line_no"], kind="stable")
    assert [tuple(r) for r in got[cols].itertuples(index=False)] == [tuple(r) for r in want[cols].itertuples(index=False)]
    for _, g in got.groupby("symbol"):
        assert list(g["line_no"]) == list(range(len(g)))


def test_metric_matrix_round_trip(spark, small_tables_dir):
    out = scratch(spark)
    panel = unscaled_panel(T.statement_lines(spark, small_tables_dir))
    panel.write.parquet(f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    FL.write_metric_matrices(panel, f"{out}/m")
    assert_same_rows(FL.read_metric_matrices(spark, f"{out}/m"), panel.toPandas(), rel=0, abs_tol=0)


def test_assignment_csv_layout(spark):
    out = scratch(spark)
    df = spark.createDataFrame([("A,1", 0), ("B", 2), ("B", 2)], "symbol string, cluster int")
    FL.write_assignment_csv(df, f"{out}/a")
    part = [f for f in os.listdir(f"{out}/a") if f.startswith("part-") and os.path.getsize(f"{out}/a/{f}") > 0][0]
    assert open(f"{out}/a/{part}").readline().rstrip("\n") == ",0"
    assert_same_rows(FL.read_assignment_csv(spark, f"{out}/a"), df.toPandas())


def land(df, folder, parts):
    for i, p in enumerate(parts):
        df.where(p).coalesce(1).write.parquet(f"{folder}/part-{i}")


def stream_paths(out, name):
    return SJ.StreamPaths(f"{out}/landing/*", f"{out}/{name}-state", f"{out}/{name}-table", f"{out}/{name}")


def test_panel_stream_equals_batch_after_restart(spark, small_tables_dir):
    out = scratch(spark)
    lines = T.statement_lines(spark, small_tables_dir)
    paths = stream_paths(out, "ckpt")
    early = F.col("crawled_date") < F.lit("2024-07-01")
    land(lines, f"{out}/landing", [early])
    SJ.statement_panel_stream(spark, paths, max_files=1)
    os.makedirs(f"{out}/landing", exist_ok=True)
    lines.where(~early).coalesce(1).write.parquet(f"{out}/landing/part-9")
    SJ.statement_panel_stream(spark, paths, max_files=1)
    expected = unscaled_panel(lines).toPandas()
    assert_same_rows(SJ.read_table(spark, paths.table), expected, rel=1e-12, abs_tol=1e-12)


def test_news_streams_equal_batch(spark, small_tables_dir):
    out = scratch(spark)
    news = T.news_items(spark, small_tables_dir)
    early = F.col("crawled_date") < F.lit("2024-09-01")
    land(news, f"{out}/landing", [early, ~early])
    paths = stream_paths(out, "articles")
    SJ.ingest_news_stream(spark, paths, max_files=1)
    articles = SJ.read_table(spark, paths.table)
    assert_same_rows(articles, dedupe_articles(news).toPandas())
    stats_paths = stream_paths(out, "stats")
    SJ.news_stats_stream(spark, stats_paths, max_files=1)
    expected = news_stats(dedupe_articles(news).drop("published_at")).toPandas()
    assert_same_rows(SJ.read_table(spark, stats_paths.table), expected, rel=1e-9, abs_tol=1e-12)


def test_published_display_panel_reads_back_equal(spark, small_tables_dir):
    from finpanel.operators.panel import display_panel
    from finpanel.plans import files as PF

    back = PF.published_round_trip_from_tables(spark, small_tables_dir)
    want = display_panel(unscaled_panel(T.statement_lines(spark, small_tables_dir))).toPandas()
    assert_same_rows(back, want, rel=0, abs_tol=0)


def test_panel_stream_replays_uncommitted_batch_exactly_once(spark, small_tables_dir):
    out = scratch(spark)
    lines = T.statement_lines(spark, small_tables_dir)
    early = F.col("crawled_date") < F.lit("2024-07-01")
    land(lines, f"{out}/landing", [early, ~early])
    paths = stream_paths(out, "ckpt")
    SJ.statement_panel_stream(spark, paths, max_files=1)
    # A stop after the last batch wrote its output but before its commit was
    # recorded: the checkpoint (made by this test) loses its last commit marker.
    commits = sorted(int(f) for f in os.listdir(f"{out}/ckpt/commits") if f.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(f"{out}/ckpt/commits/{name}"):
            os.remove(f"{out}/ckpt/commits/{name}")
    SJ.statement_panel_stream(spark, paths, max_files=1)
    assert_same_rows(SJ.read_table(spark, paths.table), unscaled_panel(lines).toPandas(), rel=1e-12, abs_tol=1e-12)


def test_health_fraud_reports_agree_with_written_confusion(spark, small_tables_dir):
    from finpanel.plans import models as PM

    run = PM.run_health_fraud(spark, small_tables_dir)
    report = run.report.toPandas()
    base = run.paths["training"].rsplit("/", 1)[0]
    for model in ("health", "fraud"):
        cm = spark.read.parquet(f"{base}/{model}_confusion").toPandas()
        rows = report[report["model"] == model].set_index("class")
        total = int(cm["companies"].sum())
        assert int(rows.loc["accuracy", "support"]) == total
        for c in ("0", "1"):
            if c in rows.index:
                assert int(rows.loc[c, "support"]) == int(cm[cm["true_class"] == c]["companies"].sum())


def test_every_published_version_holds_a_key_once(spark, small_tables_dir):
    out = scratch(spark)
    T.news_items(spark, small_tables_dir).write.parquet(f"{out}/landing/a")
    paths = stream_paths(out, "articles")
    for _ in range(2):
        SJ.ingest_news_stream(spark, paths)
    versions = os.listdir(paths.table)
    assert len(versions) == 2
    for version in versions:
        table = spark.read.parquet(f"{paths.table}/{version}")
        assert table.groupBy("article_id").count().where("count > 1").isEmpty() and not table.isEmpty()


def test_layouts_are_united_by_column_name(spark):
    out = scratch(spark)
    os.makedirs(out)
    # Made-up files of one kind in two layouts, and an empty one.
    files = {"news_a.csv": "symbol,title\nAB1,x\n", "news_b.csv": 'extra,title,symbol\n1,"y, z",CD2\n', "news_c.csv": ""}
    for name, text in files.items():
        with open(f"{out}/{name}", "w") as f:
            f.write(text)
    rows = FL.scan_prefixed_union(spark, out)["news"].collect()
    assert {(r.symbol, r.title, r.extra) for r in rows} == {("AB1", "x", None), ("CD2", "y, z", "1")}


def test_missing_published_folder_reads_empty(spark):
    schema = lines_df(spark).schema
    df = FL.read_published(spark, f"{scratch(spark)}/absent", schema)
    assert df.count() == 0 and df.schema == schema

"""Archives, vectors, shards and connected components on small made-up rows."""

import gzip
import os

import numpy as np
from pyspark.sql import functions as F

from finpanel.llm import embeddings, jobs, sharding, warc
from finpanel.llm.tables import components
from finpanel.session import work_dir

PAGES = "page_id long, url string, html string"


def test_archives_round_trip_and_store_copies_once(spark):
    large, tricky = "<p>é</p>" * 300, "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = spark.createDataFrame(
        [(1, "http://a/ b", large), (5, "http://b", large), (3, None, large), (4, "u", tricky), (6, "u", tricky), (7, "u", None), (8, "u", ""), (None, "u", "x")], PAGES
    )
    raw, target = work_dir(spark, "raw"), work_dir(spark, "deduplicated")
    warc.write_archive(warc.page_records(pages), raw)
    assert {(r.record_id, r.payload) for r in warc.read_archive(spark, raw).collect()} == {(r.page_id, r.html or "") for r in pages.collect()}
    for source in (raw, target):  # again: revisits found in an archive stay revisits
        target = work_dir(spark, "deduplicated") if source == target else target
        warc.deduplicate_archive(spark, source, target)
        found = {r.record_id: r for r in warc.read_archive(spark, target).collect()}
        assert {i: r.refers_to for i, r in found.items()} == {1: 5, 3: 5, 5: None, 4: None, 6: None, 7: None, 8: None, None: None}
        assert found[5].payload == large and found[1].payload == "" and found[1].payload_bytes == len(large.encode())
    # Other tools gzip each record by itself, all in one file.
    for name in (f for f in os.listdir(raw) if f.endswith(".gz")):
        records = gzip.decompress(open(f"{raw}/{name}", "rb").read()).split(b"WARC/1.1\r\nWARC-Type")[1:]
        with open(f"{raw}/{name}", "wb") as f:
            f.write(b"".join(gzip.compress(b"WARC/1.1\r\nWARC-Type" + r) for r in records))
        if os.path.exists(f"{raw}/.{name}.crc"):
            os.remove(f"{raw}/.{name}.crc")
    assert warc.read_archive(spark, raw).count() == pages.count()
    warc.write_archive(warc.page_records(pages.limit(0)), empty := work_dir(spark, "empty"))
    assert warc.read_archive(spark, empty).count() == 0


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.25, 0.3])).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(5)]
    odd = [(400, None, 0), (401, [0.0] * 16, 0), (402, [1.0, None] * 8, 0), (403, [float("nan")] * 16, 0), (404, vectors[0], None), (405, [], 0)]
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _, _ in rows])
    root = ids.copy()
    for _ in range(50):
        root = np.minimum(root, np.where(near, root, 10**6).min(axis=1))
    assert [found[i].n_links for i in ids] == near.sum(axis=1).tolist()
    assert [found[i].component_id for i in ids] == root.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd) and len(found) == len(rows + odd)


def test_shards_fit_and_only_large_ones_are_split(spark):
    rows = spark.range(5000).selectExpr("id", "case when id = 7 then 50000 when id = 8 then null else id % 100 end size")
    found = sharding.assign_shards(rows, ["id"], "size", 10_000)
    shards = found.groupBy("shard").agg(F.sum("size").alias("size"), F.max("shard_bytes").alias("told"), F.count("*").alias("n")).collect()
    assert sum(s.n for s in shards) == 5000 and all(s["size"] == s.told for s in shards)
    assert all(s["size"] <= 10_000 or s.n == 1 for s in shards)
    sizes = {s.shard: s["size"] for s in shards}
    for shard in sizes:
        assert sum(n for other, n in sizes.items() if other.startswith(shard[:-1])) > 10_000
    clashing = rows.withColumns({"shard": F.lit("own"), "shard_bytes": F.lit("own"), "n_bytes": F.lit(1)})
    again = sharding.assign_shards(clashing, ["id"], "size", 10_000)
    assert again.drop("n_bytes").select(found.columns).exceptAll(found).isEmpty() and again.count() == 5000
    path = spark.conf.get("spark.checkpoint.dir") + "/shards-test"
    sharding.write_shards(found, path)
    assert spark.read.parquet(path).count() == 5000
    assert sharding.assign_shards(rows.limit(0), ["id"], "size", 10).count() == 0


def test_shards_hold_whole_documents(spark, small_tables_dir):
    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    found = jobs.document_shards(spark, small_tables_dir)
    assert found.count() == docs.count() and all("/shard=p" in f for f in found.inputFiles())
    written = spark.read.parquet(*found.inputFiles()).select(docs.columns)
    assert written.exceptAll(docs).isEmpty() and docs.exceptAll(written).isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = {r.node: r.root for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}

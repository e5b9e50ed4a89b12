"""Centroid clusters, periodic runs and licence scans against plain Python on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from finpanel.llm import jobs, licenses
from finpanel.llm.centroids import cluster_vectors
from finpanel.llm.runs import find_runs, periodic_runs

DOCS = "doc_id long, text string, runs string, finds string"


def plain_clusters(rows, k, rounds, size):
    """The rules of the clustering, vector by vector in Python integers."""
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, own) if c == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def test_clusters_equal_plain_python(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + pick.normal(size=8) * 0.4).tolist()) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(60)] + [(3, rows[3][1]), (4, rows[9][1])]  # copies and repeated ids
    odd = [(300, None), (301, []), (302, [1.0] * 7), (303, [None] + [1.0] * 7), (304, [float("nan")] * 8), (305, [float("inf")] * 8)]
    # A column with a name that the operator uses itself.
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    for k, rounds in ((10, 5), (300, 1)):
        found = cluster_vectors(table, k=k, rounds=rounds, size=8)
        expected, centroids = plain_clusters(rows + odd, k, rounds, 8)
        assert sorted((r.vec_id, r.cluster, r.distance) for r in found.assigned.collect()) == expected
        each = {r.cluster: r for r in found.centroids.collect()}
        assert [each[c].centroid for c in range(len(centroids))] == centroids
        assert sum(r.vectors for r in each.values()) == len(expected) and sum(r.cluster_inertia for r in each.values()) == sum(d for *_, d in expected)
    assert cluster_vectors(table.limit(0), size=8).assigned.count() == 0
    with_null = table.limit(3).selectExpr("cast(null as long) vec_id", "embedding")
    assert cluster_vectors(with_null, size=8).assigned.count() == 3
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"), size=1).assigned.count()


def plain_runs(words, least):
    """All runs by trying each period from the smallest on."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q) and i > start:
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((start, end - start, q) for (start, end), q in found.items())


def test_runs_equal_plain_python():
    pick = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(pick.randint(1, 5)):
            words = [str(pick.randrange(pick.choice([1, 2, 3, 5]))).encode() for _ in range(pick.randint(0, 60))]
            at, period = pick.randint(0, len(words)), pick.randint(1, 8)
            texts.append(words[:at] + (words[at : at + period] * 9)[: pick.randint(0, 40)])
        least = pick.choice([2, 4, 12])
        found = [[] for _ in texts]
        for owner, *run in zip(*(x.tolist() for x in find_runs(texts, least))):
            found[owner].append(tuple(run))
        assert found == [plain_runs(words, least) for words in texts]


def test_runs_of_documents(spark):
    passage = " ".join(f"w{i}" for i in range(700))
    texts = ["a b c " * 5, "a b c " * 5, "", None, " \t\n", "x" * 100_000, "é é " * 6 + "é é " * 6 + "end", f"{passage} {passage}\n{passage} w0 and on", "word " * 100_000]
    docs = spark.createDataFrame([(i or None, t, "own", "own") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    told = {i: [tuple(x) for x in r.runs] for i, r in rows.items()}
    assert told == {None: [(0, 15, 3)], 1: [(0, 15, 3)], 2: [], 3: [], 4: [], 5: [], 6: [(0, 12, 1)], 7: [(0, 2101, 700)], 8: [(0, 100_000, 1)]}
    assert [rows[i].collapsed for i in (None, 2, 3, 6, 7, 8)] == ["a b c", "", "", "é é end", f"{passage} and on", "word"]
    assert periodic_runs(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in jobs.run_report(docs).collect()}
    assert (report[7].start, report[7].length, report[7].period, report[7].exponent_milli) == (0, 2101, 700, 3001)
    assert report[7].runs_sha256 == hashlib.sha256(b"0,2101,700\n").hexdigest() and report[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert report[2].n_runs == 0 and report[2].start is None and report[2].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_rules_name_their_keyword():
    rules = licenses.read_rules()
    assert len(rules) > 200 and all(re.compile(r.pattern) and 0 < r.confidence <= 1 for r in rules)
    # Whatever the optional parts, a match holds the keyword: shown on each rule's shortest form.
    scanner = licenses.Scanner(rules, ())
    for rule in rules:
        short = re.sub(r"\((?:[^()]|\([^()]*\))*\)(\?|\*|\{0,\d+\})", "", rule.pattern)
        for _ in range(3):
            short = re.sub(r"\(([^()|]*)(\|[^()]*)?\)", r"\1", short)
        short = re.sub(r"\[\^ \]\+", "x", re.sub(r"\[([^\]^])[^\]]*\]\+?", r"\1", re.sub(r".\?", "", short)))
        found = scanner.scan(licenses.folded(short))
        assert rule.label in {f["label"] for f in found}, (rule, short)


def test_licences_in_texts(spark):
    cases = {
        "Released under the MIT License.": ["mit"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
        "see https://creativecommons.org/licenses/by-sa/4.0/ and\nAll rights reserved": ["cc-by-sa", "all-rights-reserved"],
        "Tous droits réservés": ["all-rights-reserved"],
        "wir kommen mit dem Apache, Version folgt; a permit license": [],
        "": [],
        None: [],
        "x " * 200_000: [],
    }
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(cases)], DOCS)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [[f.label for f in found[i].finds] for i in range(len(cases))] == list(cases.values())
    assert found[10].n_words == 200_000 and found[3].finds[0].start == 4
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_phrases_are_found_everywhere(spark):
    text = "a-b,A b a; ab a b-a MIT"
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), rules=(), phrases={"a b a": "aba", "mit": "m"}).collect()
    assert [(f.label, f.start, f.words, f.fixed) for f in rows[0].finds] == [("aba", 0, 3, True), ("aba", 2, 3, True), ("aba", 6, 3, True), ("m", 9, 1, True)]


def test_an_earlier_rule_hides_what_lies_inside_its_find():
    rules = licenses.read_rules("[a 1.0]\nlong | b c | a b c d\n[b 0.5]\ninside | b | b( c)?\noverlapping | d | c d e\n")
    found = licenses.Scanner(rules, ()).scan(licenses.folded("a b c d e b"))
    assert [(f["label"], f["start"]) for f in found] == [("long", 0), ("overlapping", 2), ("inside", 5)]

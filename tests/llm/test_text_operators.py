"""Token, packing, fingerprint, near-copy and classifier operators on small made-up rows."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

import corpus_pipeline
from finpanel.llm import bpe, jobs, packing, quality, simhash, sketch, tokens, toxicity
from finpanel.llm.tables import labelled_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the tests: empty, null, repeated and very long texts, special strings, odd
# white space and letters whose lower case has another length.
TEXTS = [
    "The quick brown fox isn't here, it's 42 years old!",
    "The quick brown fox isn't here, it's 42 years old!",
    "",
    None,
    "   \n\t ",
    "a",
    "<|endoftext|> in the middle <|endoftext|>",
    "ΣΑΣ İstanbul ǅ naïve café \x1c x\x85y  double  space\r\n\r\nend ",
    "zqxj" * 3000,
    "word " * 5000,
    "漢字ひらがな 😀😀 mixed ١٢٣",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, first=0):
    rows = [(first + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("kind", [bpe.Encoder, bpe.MergingEncoder])
def test_ids_equal_the_tokenizers_library(name, kind):
    definition = open(path(name), encoding="utf-8").read()
    library, own, decoder = Tokenizer.from_file(path(name)), kind(definition), bpe.Decoder(definition)
    # Letters of all ages, but for those whose lower case only the library's tables have.
    letters = [chr(c) for c in range(0x500, 0x32000, 7) if not 0xD800 <= c < 0xE000]
    letters = [c for c in letters if Lowercase().normalize_str(c) == c.lower()]
    pick = random.Random(3)
    made = ["".join(pick.choice("aaabcdeinorst THE'sdlrm  \n09Àéß,.!!漢") for _ in range(pick.randint(1, 50))) for _ in range(2000)]
    texts = [*[t or "" for t in TEXTS], *made, *[f"a{c}b 1{c}2" for c in letters]]
    found = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [own.encode(text) for text in texts] == found
    found += [ids[:k] for ids in found[:200] for k in range(0, len(ids), 7)]  # cut anywhere, also within a character
    assert decoder.decode(pa.array(found, pa.list_(pa.int32()))).to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in found]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_lists_of_ids_equal_the_tokenizers_library(name):
    library, own = Tokenizer.from_file(path(name)), bpe.MergingEncoder(open(path(name), encoding="utf-8").read())
    # Made up: added tokens within words, in capitals and at both ends, and what stands for them inside.
    odd = ["a<|endoftext|>b<|startoftext|>", "<|ENDOFTEXT|> EJEAH ejeah EJEAG,", "\n\na\nb,\n", "\x00 \x0b\x0c\u2003x\u3000y\xa0z", "don't,", "𝐀𝐁 ①² ½"]
    pick = random.Random(4)
    made = ["".join(pick.choice("aaabcdeinorst THE'sdlrm  \n09Àéß,.!!漢\x1d\x85") for _ in range(pick.randint(0, 50))) for _ in range(2000)]
    texts = pa.array([*TEXTS, *odd, *made], pa.string())
    found = [library.encode(text or "", add_special_tokens=False).ids for text in texts.to_pylist()]
    assert own.lists(texts).to_pylist() == found
    assert own.lists(texts[5:40]).to_pylist() == found[5:40]
    assert own.lists(texts[:0]).to_pylist() == []


def test_words_of_many_texts_are_merged_in_one_call(monkeypatch):
    encoder = bpe.MergingEncoder(open(path("word_bpe_49k.json"), encoding="utf-8").read())
    merging, merged = encoder.merging, []

    class Counting:
        def __getattr__(self, name):
            merged.append(name)
            return getattr(merging, name)

    monkeypatch.setattr(encoder, "merging", Counting())
    texts = pa.array([f"unheardof{'x' * n} words, and words again" for n in range(100)])
    assert len(encoder.lists(texts)) == 100 and len(merged) == 1


def test_encode_and_decode_columns(spark):
    docs = documents(spark, TEXTS)
    rows = tokens.decode_ids(tokens.encode_texts(docs, path("byte_bpe_50k.json")), path("byte_bpe_50k.json")).collect()
    assert [r.decoded for r in rows] == [t or "" for t in TEXTS]
    assert tokens.encode_texts(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_counts_and_what_fits_a_limit(spark):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for r in tokens.count_tokens(documents(spark, TEXTS), path("byte_bpe_50k.json"), 7).collect():
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert (r.limit_bytes == len(text.encode())) == (r.n_tokens <= 7)
    counter = bpe.PrefixCounter(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    word = "uncharacteristically"
    counts = counter.pieces(word)[0]
    assert list(counts) == [len(library.encode(word[:n]).ids) for n in range(1, len(word) + 1)]


def test_packing_is_gapless_and_whole(spark):
    docs = documents(spark, TEXTS)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, path("word_bpe_49k.json"), 256).collect()
    places = {}
    for r in rows:
        ids = [*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0][r.start : r.start + 256]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert r.token_ids == ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(docs.limit(0), path("word_bpe_49k.json"), 256).count() == 0


def test_pieces_do_not_depend_on_batches(spark, monkeypatch):
    docs = documents(spark, TEXTS * 3).coalesce(1)
    whole = packing.cut_documents(docs, path("word_bpe_49k.json"), 256).collect()
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", 100)
    monkeypatch.setattr(packing, "IDS_IN_A_BATCH", 300)
    assert packing.cut_documents(docs, path("word_bpe_49k.json"), 256).collect() == whole
    assert {r.doc_id for r in whole} == set(range(3 * len(TEXTS)))


def test_plan_uses_few_sequences():
    pick = random.Random(5)
    histogram = {n: pick.randint(1, 40) for n in pick.sample(range(1, 513), 200)}
    plan = packing.solve(histogram, 512)
    held = {}
    for chosen, times in plan:
        assert sum(k * n for k, n in chosen.items()) <= 512
        for k, n in chosen.items():
            held[k] = held.get(k, 0) + n * times
    assert held == histogram
    assert sum(times for _, times in plan) <= 1.02 * sum(k * n for k, n in histogram.items()) / 512 + 1


def sequences(plan, histogram, capacity):
    """How many sequences a plan has, which must hold every length as often as it occurs."""
    assert all(sum(k * n for k, n in chosen.items()) <= capacity for chosen, _ in plan)
    assert {k: sum(chosen.get(k, 0) * times for chosen, times in plan) for k in histogram} == histogram
    return sum(times for _, times in plan)


@pytest.mark.parametrize("many", [1, 100, 10**7])
def test_program_needs_fewer_sequences_than_best_fit(many):
    """Lengths that best fit pairs badly: 51 with 27, where 51 + 26 + 23 fills a sequence."""
    histogram = {51: 6 * many, 27: 6 * many, 26: 6 * many, 23: 12 * many}
    assert sequences(packing.best_fit(histogram, 100), histogram, 100) == 11 * many
    assert sequences(packing.solve(histogram, 100), histogram, 100) == 9 * many


def test_knapsack_equals_trying_everything():
    pick = random.Random(8)
    for _ in range(50):
        lengths = np.array(sorted(pick.sample(range(1, 30), 4)))
        worth = np.array([pick.random() for _ in lengths])
        times, value = packing.best_configuration(lengths, worth, 40)
        fits = (c for c in itertools.product(*(range(40 // n + 1) for n in lengths)) if np.dot(c, lengths) <= 40)
        assert value == pytest.approx(max(np.dot(c, worth) for c in fits)) == pytest.approx(times @ worth)
        assert times @ lengths <= 40


def brute_components(values, near):
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if near(a, b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize("bucket", [4096, 3])
def test_simhash_links_equal_brute_force(spark, monkeypatch, bucket):
    """With small buckets, crowded ones go by way of midpoints and give the same groups."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    pick = random.Random(9)
    centres = [pick.getrandbits(64) for _ in range(4)] + [0]
    values = [c ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(0, 5))}) for c in centres for _ in range(7)]
    rows = spark.createDataFrame([(simhash.signed(v),) for v in sorted(set(values))], "fingerprint long")
    values = [r.fingerprint & (1 << 64) - 1 for r in rows.collect()]
    links = simhash.link_fingerprints(rows, 4).collect()
    at = {simhash.signed(v): i for i, v in enumerate(values)}
    pairs = {(at[r.a], at[r.b]) for r in links}
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in pairs)
    found = brute_components(list(range(len(values))), lambda a, b: (a, b) in pairs)
    assert found == brute_components(values, lambda a, b: (a ^ b).bit_count() <= 4)


def test_near_duplicates_and_fingerprints(spark):
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, TEXTS, first=10)).collect()}
    assert rows[10].component_id == rows[11].component_id == 10
    assert rows[12].fingerprint == 0 and rows[13].component_id == rows[14].component_id == 12
    assert rows[15].fingerprint == simhash.signed(xxhash.xxh64_intdigest(b"a", 42))
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_sketches_and_next_documents(spark):
    docs = documents(spark, TEXTS).repartition(3)
    rows = {r.doc_id: r for r in sketch.with_next(sketch.fingerprint_documents(docs), {"following": "text", "near": "sketch"}).collect()}
    assert {i: r.following for i, r in rows.items()} == {i: TEXTS[(i + 1) % len(TEXTS)] for i in range(len(TEXTS))}
    assert rows[0].sketch == rows[1].sketch == rows[0].near and rows[2].sketch == []
    words = [f"w{i}" for i in range(4000)]
    pair = spark.createDataFrame([(" ".join(words), " ".join(words[:1000]))], "a string, b string")
    both = pair.select(sketch.sketch(F.col("a")).alias("a"), sketch.sketch(F.col("b")).alias("b"))
    assert both.select(sketch.containment(F.col("a"), F.col("b"))).first()[0] == 1.0
    every = pair.select(sketch.sketch(F.col("a"), kept=1.0).alias("a")).first().a
    assert len(every) == 3998 and both.first().a == [h for h in every if h < 1 << 47]
    merged = pair.select(sketch.sketch(F.col("a")).alias("a"), sketch.sketch(F.lit(" ".join(words[998:1000] + ["new"]))).alias("b"))
    whole = pair.select(sketch.sketch(F.concat(F.col("b"), F.lit(" new"))).alias("c")).first().c
    assert set(whole) == set(both.first().b) | set(merged.first().b)


def test_sketches_of_short_texts(spark):
    """Texts of 5 to 50 words beside a long one that holds them, and with their last quarter changed:
    what the long text holds is found whole, and the likeness of edited texts is within its error."""
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for n in range(5, 51):
        text, kept = words[n * 50 : n * 51], n - n // 4
        rows.append((n, " ".join(words), " ".join(text), " ".join(text[:kept] + [f"x{i}" for i in range(n - kept)])))
    found = spark.createDataFrame(rows, "n int, long string, text string, edited string")
    for kept in (0.5, 1.0):
        sketches = found.select("n", *[sketch.sketch(F.col(c), kept).alias(c) for c in ("long", "text", "edited")])
        likeness = [sketch.containment(F.col("text"), F.col(c)).alias(c) for c in ("long", "edited")]
        errors = []
        for r in sketches.select("n", F.size("text").alias("hashes"), *likeness).collect():
            assert r.long == (1.0 if r.hashes else 0.0) and (r.hashes or r.n < 10)
            errors.append((r.edited - max(0, r.n - r.n // 4 - 2) / (r.n - 2)) * (2 * (r.n - 2)) ** 0.5)
        assert max(map(abs, errors)) < (4 if kept < 1 else 1e-9)
        # Counting from the smaller of two sketches gives a little too much, by less than the error.
        assert -0.5 < sum(errors) / len(errors) < 1


def test_next_document_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(sketch, "RANGES_PER_PARTITION", 20)
    rows = spark.range(0, 3000, 3).selectExpr("id doc_id", "cast(id as string) text").repartition(5)
    found = {r.doc_id: r.following for r in sketch.with_next(rows, {"following": "text"}).collect()}
    assert found == {i: str((i + 3) % 3000) for i in range(0, 3000, 3)}


def made_up_texts(seed, count, mark):
    pick = random.Random(seed)
    words = ["river", "stone", "window", "market", "letter", "garden", "evening", "school", "paper", "winter"]
    return [" ".join(mark(pick, pick.choice(words)) for _ in range(pick.randint(20, 60))) for _ in range(count)]


def test_quality_separates_held_out_texts(spark):
    good, bad = (made_up_texts(s, 240, m) for s, m in ((1, lambda p, w: w), (2, lambda p, w: w.upper() + p.choice(["!!", "%%", "$$"]))))
    rows = [(t, 1) for t in good[:200]] + [(t, 0) for t in bad[:200]] + [(None, 1), ("x", None)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int"))
    scored = quality.score_quality(documents(spark, good[200:] + bad[200:] + ["", None]), model).orderBy("doc_id").collect()
    assert np.mean([r.score > 0.5 for r in scored[:40]]) > 0.95 and np.mean([r.score < 0.5 for r in scored[40:80]]) > 0.95
    assert scored[80].score == scored[81].score
    empty = quality.fit_quality(spark.createDataFrame([], "text string, label int"))
    assert quality.score_quality(documents(spark, ["a"]), empty).first().score == pytest.approx(0.5)


def test_toxicity_on_held_out_texts(spark):
    """The insults are made up and stand for real ones."""
    toxic = made_up_texts(3, 160, lambda p, w: p.choice(["grobnik", "snarfel", "blitwurm"]) if p.random() < 0.1 else w)
    clean = made_up_texts(4, 300, lambda p, w: w)
    toxic = [t + " grobnik snarfel" for t in toxic]
    labelled = spark.createDataFrame([(t, 1) for t in toxic[:120]] + [(t, 0) for t in clean[:200]], "text string, label int")
    docs = documents(spark, toxic[120:] + clean[200:] + ["", None])
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labelled)).orderBy("doc_id").collect()
    assert all(r.score > 0.7 for r in scores[:40]) and all(r.score < 0.3 for r in scores[40:])
    docs = documents(spark, ["a", None])
    none = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labelled.limit(0))).collect()
    assert len(none) == 2 and all(r.score < 0.5 for r in none)


def test_labelled_sample_is_bounded(spark):
    """A third of the labelled documents are copies of one text, and one id occurs many times."""
    docs = spark.range(3000).selectExpr("if(id > 2500, 7, id) doc_id", "if(id % 3 = 0, 'copy', concat('t', id)) text")
    labels = spark.range(4000).selectExpr("id doc_id", "int(id % 2) label").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, label int"))
    sample = labelled_texts(docs, labels, 200).toPandas()
    assert len(sample) <= 400 and 40 < (sample["text"] == "copy").sum() < 180 and set(sample["label"]) == {0, 1}
    assert len(labelled_texts(docs, labels, 10_000).toPandas()) == 2501
    assert labelled_texts(docs.limit(0), labels, 5).count() == 0


@pytest.mark.parametrize(("job", "label", "folds", "held", "least"), [(jobs.toxic_documents, "toxic", 3, 1, 0.7), (jobs.document_quality, "quality", 5, 0, 0.3)])
def test_classifiers_on_held_out_documents(spark, tables_dir, job, label, folds, held, least):
    """Only documents outside the held-out fold are learnt from; most held-out ones are told right."""
    known = {r.doc_id: r[label] for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    right = {0: [], 1: []}
    for r in job(spark, tables_dir).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
        if r.held_out and known.get(r.doc_id) is not None:
            right[known[r.doc_id]].append(r.predicted == known[r.doc_id])
    assert np.mean(right[0]) > 0.7 and np.mean(right[1]) > 0.7 and np.mean(right[0] + right[1]) > 0.9


def test_pipeline_stages_keep_the_columns(spark, small_tables_dir):
    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    odd = docs.limit(50).union(spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0)], DOCS))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, small_tables_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= 52
    packed = corpus_pipeline.run(spark, small_tables_dir)
    assert packed.count() > 0 and packed.where("size(token_ids) = length").count() == packed.count()


def test_pipeline_decides_by_row(spark, tables_dir):
    """Rows without an id, equal rows, and a column named like a score."""
    labels = {r.doc_id for r in spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic = 1").collect()}
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("score", F.lit(5))
    toxic = docs.where(F.col("doc_id").isin(*labels))
    mixed = docs.union(toxic.withColumn("doc_id", F.lit(None).cast("long")))
    kept = corpus_pipeline.drop_toxic(spark, mixed, tables_dir)
    assert kept.columns == docs.columns and {r.score for r in kept.select("score").distinct().collect()} == {5}
    assert kept.where("doc_id is null").count() < toxic.count() / 2
    rows = documents(spark, ["one two three four five"]).unionAll(documents(spark, ["one two three four five"] * 2))
    rows = rows.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.lit(None)).otherwise(F.col("doc_id")))
    assert corpus_pipeline.keep_one_of_near_copies(spark, rows, tables_dir).count() == 1

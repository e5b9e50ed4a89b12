"""Toxicity by weak supervision: many lexicon and pattern voters, a generative model of
how accurate they are and how they depend on each other, and a linear classifier."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.logistic import fit_presence, sigmoid
from finpanel.llm.tables import sample_by_hash, stored
from finpanel.session import ship_package

STEMS = (4, 5, 6)
LEXICONS = 3
VOTERS = LEXICONS + len(STEMS)
# Texts hold so many rare terms that a few are in toxic ones only by chance: a term
# needs this much log-likelihood.
EVIDENCE = 18
WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[str]:
    """Distinct lower-case words, and word beginnings written with a star."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def voter(term: str) -> int:
    """Words are spread over several lexicons; beginnings of one length are one pattern."""
    return LEXICONS + STEMS.index(len(term) - 1) if term.endswith("*") else sum(map(ord, term)) % LEXICONS


def find_terms(chosen: DataFrame) -> list[str]:
    """Terms that mark toxic texts in `chosen` (text, label): in three toxic texts at least,
    and far likelier there than in others."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                found = list(terms(text.as_py()))
                yield pa.record_batch([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], names=["term", "label"])

    sizes = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    counts = chosen.mapInArrow(split, "term string, label int").groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    marked = counts.where("toxic >= 3").withColumn("odds", odds).where(f"odds > 3 and toxic * odds > {EVIDENCE}")
    return sorted(r.term for r in marked.select("term").collect())


def label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 5000) -> np.ndarray:
    """The probability of being toxic for each pattern of votes (rows of 0 and 1) that
    occurs `counts` times, and `known` times in texts labelled 0 and 1.

    Expectation maximisation: within each class a voter depends on one other voter,
    chosen as the tree with the most mutual information, which models correlated
    voters; each class has its own error rates. Probabilities that don't settle are an error. The few labelled texts weigh as much as
    all others together, so that the classes keep their meaning.
    """
    guess = np.stack([votes.sum(axis=1) == 0, votes.sum(axis=1) > 0])
    toxic = ((known + 0.5 * guess) / (known + 0.5 * guess).sum(axis=0))[1]
    known = known * counts.sum() / max(known.sum(), 1)
    total = counts.sum() + known.sum()
    for _ in range(rounds):
        weights = np.stack([(1 - toxic) * counts, toxic * counts]) + known
        on = np.stack([1 - votes, votes], axis=2)  # pattern, voter, value
        joint = np.einsum("yp,pia,pjb->yijab", weights, on, on) + 0.25 / VOTERS
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        alone = joint.sum(axis=4)
        apart = alone[..., :, None] * joint.sum(axis=3)[..., None, :]
        shared = np.einsum("y,yijab->ij", weights.sum(axis=1) / total, joint * np.log(joint / apart))
        inside, parent = [0], {0: None}
        while len(inside) < votes.shape[1]:
            outside = [j for j in range(votes.shape[1]) if j not in parent]
            _, i, j = max((shared[i, j], i, j) for i in inside for j in outside)
            parent[j] = i
            inside.append(j)
        log = np.log(weights.sum(axis=1) / total + 1e-9)[:, None] + np.zeros((2, len(votes)))
        for j, i in parent.items():
            if i is None:
                log += np.log(joint[:, j, j].diagonal(axis1=1, axis2=2) / joint[:, j, j].diagonal(axis1=1, axis2=2).sum(axis=1, keepdims=True))[:, votes[:, j]]
            else:
                log += np.log(joint[:, i, j] / joint[:, i, j].sum(axis=2, keepdims=True))[:, votes[:, i], votes[:, j]]
        new = sigmoid(log[1] - log[0])
        if np.abs(new - toxic).max() < 1e-6:
            return new
        toxic = new
    raise RuntimeError(f"the label model did not settle in {rounds} rounds")


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their voters, weights of all terms and then of all voters, and the score of a
    text without any term."""

    terms: tuple[str, ...]
    voters: np.ndarray
    weights: np.ndarray
    intercept: float


def finder(terms: tuple[str, ...]) -> Callable[[str | None], list[int]]:
    """A function that gives the numbers of the `terms` in a text."""
    known = {t: i for i, t in enumerate(terms)}
    words = {t for t in known if not t.endswith("*")}
    stems = {n: {t[:-1] for t in known if t.endswith("*") and len(t) == n + 1} for n in STEMS}

    def find(text: str | None) -> list[int]:
        own = set(WORD.findall((text or "").lower()))
        found = [known[w] for w in own & words]
        for n, held in stems.items():
            found += [known[s + "*"] for s in {w[:n] for w in own if len(w) > n} & held]
        return sorted(found)

    return find


def fit_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = 50_000) -> ToxicityModel:
    """Learn from `labelled` (text, label 1 toxic or 0 not; rows with a null are left out), a
    bounded sample such as `labelled_texts` gives, and from the votes on all `docs` (text).

    Voters are made from the labelled texts. The votes on all texts are counted by pattern
    for the label model, and the classifier learns the model's labels on about `sample` texts
    at most. Without toxic labels every score is near 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = labelled.where("text is not null and label is not null").select("text", F.col("label").cast("int").alias("label"))
    marked = tuple(find_terms(chosen))
    numbers = spark.sparkContext.broadcast(marked)

    @F.arrow_udf("array<int>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms_of = finder(numbers.value)
        for texts in batches:
            yield pa.array([terms_of(text.as_py()) for text in texts], pa.list_(pa.int32()))

    found = stored(docs.select(F.xxhash64("text").alias("key"), find("text").alias("found")).where("size(found) > 0"), "toxic_terms")
    silent = docs.count() - found.count()
    own = np.array([voter(t) for t in marked], "i8")
    pattern = F.lit(0)
    for v in range(VOTERS):
        held = F.array(*[F.lit(int(i)) for i in np.flatnonzero(own == v)]).cast("array<int>")
        pattern = pattern + F.arrays_overlap("found", held).cast("int") * (1 << v)
    counts = np.zeros((3, 1 << VOTERS))
    counts[2, 0] = silent
    for r in found.groupBy(pattern.alias("votes")).count().collect():
        counts[2, r.votes] += r["count"]
    for r in chosen.select("label", find("text").alias("found")).groupBy("label", pattern.alias("votes")).count().collect():
        counts[r.label, r.votes] = r["count"]
    if not counts[2].any():
        return ToxicityModel((), own[:0], np.zeros(VOTERS), -35.0)
    votes = np.arange(1 << VOTERS)[:, None] >> np.arange(VOTERS) & 1
    toxic = label_model(votes, counts[2], counts[:2])
    # Texts without terms are all alike: they count by their share.
    lists = [np.array(r.found, "i8") for r in sample_by_hash(found, "key", sample).select("found").collect()]
    lists += [np.empty(0, "i8")] * round(min(sample, silent * max(1, len(lists)) / max(1, found.count())))
    masks = [int(np.bitwise_or.reduce(1 << own[r])) if len(r) else 0 for r in lists]
    # Beside its terms, a text has the votes that they cast: rare terms learn from others.
    rows = [np.concatenate([r, len(marked) + np.unique(own[r])]) for r in lists]
    return ToxicityModel(marked, own, *fit_presence(rows, toxic[masks], len(marked) + VOTERS))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Add the probability that each whole text of `docs` (text) is toxic as the column `score`,
    in place of one that has this name. Null and empty texts get the score of texts
    without any term."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        terms_of, own, weights = finder(m.terms), m.voters, m.weights
        for texts in batches:
            found = [np.array(terms_of(text.as_py()), "i8") for text in texts]
            sums = [weights[r].sum() + weights[len(own) + np.unique(own[r])].sum() if len(r) else 0.0 for r in found]
            yield pa.array(sigmoid(np.array(sums, "f8") + m.intercept))

    return docs.withColumn(score, scores("text"))

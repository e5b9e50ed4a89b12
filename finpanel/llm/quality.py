"""Quality scores from compression: text that a dictionary of good texts shortens more
than a dictionary of bad ones is likelier to be good."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.logistic import fit_line, sigmoid
from finpanel.session import ship_package

DICTIONARY_BYTES = 65_536
BLOCK = 2048
# Added to a text's length, so that a few bytes can't say much.
LEAST_BYTES = 100


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


@lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def difference(text: str | None, good: bytes, bad: bytes) -> float:
    """How many bytes the good dictionary saves over the bad one, for each byte of text.
    The text is compressed in blocks, so that the dictionaries count to its end."""
    data = (text or "").encode("utf-8", "replace")
    by_good, by_bad = compressor(good).compress, compressor(bad).compress
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    return sum([len(by_bad(b)) - len(by_good(b)) for b in blocks]) / (len(data) + LEAST_BYTES)


def dictionary(texts: list[str]) -> bytes:
    samples = [t.encode("utf-8", "replace") for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few texts to choose from: take them as they are
        return b"\n".join(samples)[:DICTIONARY_BYTES] or b"\n" * 8


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit to `labelled` (text, label 1 good or 0 bad; rows with a null are left out), which
    the driver reads whole: a bounded sample such as `labelled_texts` gives.

    Two thirds of the texts make the dictionaries, the others set the curve from
    differences to probabilities. Without rows of both labels every score is the share of
    label 1, or 0.5.
    """
    known = labelled.where("text is not null and label is not null").select("text", "label", F.xxhash64("text").alias("key"))
    found: dict[int, list[tuple[str, int]]] = {0: [], 1: []}
    for r in known.toLocalIterator():
        found[int(r.label)].append((r.text, r.key))
    found = {label: sorted(rows) for label, rows in found.items()}
    bad, good = found[0], found[1]
    if not bad or not good:
        share = len(good) / max(1, len(good) + len(bad)) if good or bad else 0.5
        share = min(max(share, 0.001), 0.999)
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, float(np.log(share / (1 - share))))
    by_good, by_bad = (dictionary([t for t, k in rows if k % 3] or [t for t, _ in rows]) for rows in (good, bad))
    held = [(t, y) for y, rows in ((1, good), (0, bad)) for t, k in rows if not k % 3 or len(rows) < 30]
    x = np.array([difference(t, by_good, by_bad) for t, _ in held])
    slope, intercept = fit_line(x, np.array([y for _, y in held], "f8"))
    return QualityModel(by_good, by_bad, slope, intercept)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a whole text is good as the column `score`, in place of one
    that has this name. Null counts as empty, which has the score of a text that neither
    dictionary favours."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for texts in batches:
            x = np.array([difference(t.as_py(), m.good, m.bad) for t in texts], "f8")
            yield pa.array(sigmoid(m.slope * x + m.intercept))

    return docs.withColumn(score, scores(F.col(text)))

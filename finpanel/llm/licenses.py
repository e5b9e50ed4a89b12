"""Licences named in texts, found by ordered signature rules.

`license_rules.txt` holds the rules. One pass over a text looks for all their keywords, and
only rules whose keyword occurs are matched. Where finds overlap, one that lies inside the
find of an earlier rule is hidden by it.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib.resources import files

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from finpanel.session import ship_package

# A to Z in lower case; ASCII characters that are neither letters nor digits part words.
FOLDED = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))
FIND = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("confidence", pa.float64()), ("fixed", pa.bool_())])


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    confidence: float


def folded(text: str | None) -> str:
    """The text's words in lower case, one space apart and around. Bytes stand for
    characters, so that positions are found fast."""
    words = (text or "").encode().translate(FOLDED).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else " "


def read_rules(text: str | None = None) -> tuple[Rule, ...]:
    """Rules in order from lines `label | keyword | pattern`; the library's own by default."""
    text = text if text is not None else files("finpanel.llm").joinpath("license_rules.txt").read_text(encoding="utf-8")
    rules, confidence = [], 1.0
    for line in text.splitlines():
        if line.startswith("["):
            confidence = float(line.strip("[]").split()[-1])
        elif line.strip() and not line.startswith("#"):
            label, keyword, pattern = (part.strip() for part in line.split("|", 2))
            rules.append(Rule(label, keyword, pattern, confidence))
    return tuple(rules)


class Scanner:
    """Finds rules and fixed phrases in folded texts."""

    def __init__(self, rules: tuple[Rule, ...], phrases: tuple[tuple[str, str], ...]):
        self.rules = [(r, re.compile(f"(?<= ){r.pattern.encode().decode('latin-1')}(?= )")) for r in rules]
        self.phrases = [(label, folded(phrase)) for phrase, label in phrases if phrase.strip()]
        gates: dict[str, list[int]] = {}
        for k, rule in enumerate(rules):
            gates.setdefault(rule.keyword.encode().decode("latin-1"), []).append(k)
        for k, (_, phrase) in enumerate(self.phrases):
            gates.setdefault(phrase, []).append(len(rules) + k)
        self.gates = ahocorasick.Automaton()
        for keyword, opened in gates.items():
            self.gates.add_word(keyword, opened)
        if gates:
            self.gates.make_automaton()

    def _phrase(self, text: str, k: int) -> Iterator[tuple[int, int]]:
        """All places of a phrase, those that overlap each other included."""
        phrase, at = self.phrases[k][1], -1
        while (at := text.find(phrase, at + 1)) >= 0:
            yield at + 1, at + len(phrase) - 1

    def _visible(self, text: str, opened: list[int]) -> Iterator[tuple[int, int, int]]:
        """(start, end, rule) of what no earlier find contains."""
        kept: list[tuple[int, int]] = []
        longest = 0
        for k in opened:
            found = [m.span() for m in self.rules[k][1].finditer(text)]
            for start, end in found:
                at = bisect_right(kept, (start, len(text)))
                hidden = False
                while at and not hidden and kept[at - 1][0] >= end - longest:
                    at -= 1
                    hidden = kept[at][1] >= end
                if not hidden:
                    yield start, end, k
                    insort(kept, (start, end))
                    longest = max(longest, end - start)

    def scan(self, text: str) -> list[dict]:
        """The finds in a folded text by place: label, first word and number of words."""
        opened = sorted({k for _, gate in self.gates.iter(text) for k in gate}) if len(self.gates) else []
        if not opened:
            return []
        rules = [k for k in opened if k < len(self.rules)]
        spans = [(start, end, self.rules[k][0].label, self.rules[k][0].confidence, False) for start, end, k in self._visible(text, rules)]
        for k in opened[len(rules) :]:
            k -= len(self.rules)
            spans += [(start, end, self.phrases[k][0], 1.0, True) for start, end in self._phrase(text, k)]
        finds, word, at = [], -1, 0
        for start, end, label, confidence, fixed in sorted(spans):
            word, at = word + text.count(" ", at, start), start
            finds.append({"label": label, "start": word, "words": text.count(" ", start, end) + 1, "confidence": confidence, "fixed": fixed})
        return finds


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...], phrases: tuple[tuple[str, str], ...]) -> Scanner:
    """One scanner per process and set of rules."""
    return Scanner(rules, phrases)


def scan_licenses(docs: DataFrame, rules: tuple[Rule, ...] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, n_words, finds) for every row of `docs` (doc_id, text).

    Words are runs of ASCII letters and digits and of all other characters, A to Z in lower
    case. `finds` holds (label, start: the first word's number, words, confidence, fixed) in
    order. `phrases` {words: label} are looked for beside the rules: every place counts, is
    `fixed` and is never hidden. Null and empty texts have no words and no finds. Rows that
    repeat an id each get a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rules, phrases = rules if rules is not None else read_rules(), tuple((phrases or {}).items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = scanner(rules, phrases)
        for batch in batches:
            sizes, finds = [], []
            for text in batch.column(1):
                words = folded(text.as_py())
                sizes.append(words.count(" ") - 1)
                finds.append(found.scan(words))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(finds, pa.list_(FIND))]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "finds"])

    schema = "doc_id long, n_words long, finds array<struct<label: string, start: long, words: long, confidence: double, fixed: boolean>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)

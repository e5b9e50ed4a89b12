"""Byte-pair encoding of texts by dynamic programming over word prefixes.

Every prefix of a word has exactly one valid last token: the token that ends
there and is compatible with the last token of what stands before it. An
automaton over the vocabulary finds the tokens that end at each position, a
pair test picks the valid one, and following the back-pointers from the end of
the word gives the ids. Merging pairs step by step is never needed.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Regex, pre_tokenizers

INFINITE = float("inf")
# A word's last symbol differs from the same symbol inside a word in vocabularies
# with word ends; it is written as a private-use character.
WORD_END = 0xE000
REMEMBERED_LENGTH = 64
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACES = re.compile(r"\s\s")
# str.split() takes these for white space, the tokenizers' patterns don't.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


def remember(memory: dict, key: str, value: tuple, most: int) -> None:
    """Keep short keys, `most` of them; start afresh when the memory is full."""
    if len(key) <= REMEMBERED_LENGTH:
        if len(memory) >= most:
            memory.clear()
        memory[key] = value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Ranges of the letters and digits that this Python's `regex` knows and the tokenizers
    library, whose Unicode tables are older, doesn't."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for kind in (r"\p{L}", r"\p{N}"):
        known = pre_tokenizers.Split(Regex(f"{kind}+"), "removed")
        found += [c for part, _ in known.pre_tokenize_str("".join(regex.findall(kind, every))) for c in part]
    codes = sorted(map(ord, found))
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


def lowered(text: str) -> str:
    """The text composed and in lower case."""
    # Capital sigma has a special form at word ends only in str.lower().
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Vocabulary:
    """Tokens, their merges and the pair test."""

    def __init__(self, model: dict):
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = {self._symbols(token): i for token, i in model["vocab"].items()}
        self.ranks: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = map(self._symbols, merge.split(" ") if isinstance(merge, str) else merge)
            self.ranks.setdefault((left, right), rank)
            self.parts.setdefault(left + right, (left, right, rank))
        self._left: dict[str, list[tuple[str, float]]] = {}
        self._right: dict[str, list[tuple[str, float]]] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if self._whole(token):
                self.automaton.add_word(token, (len(token), token))
        self.automaton.make_automaton()

    def _symbols(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token[: -len(self.suffix)]
            return token[:-1] + chr(WORD_END + ord(token[-1]))
        return token

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stand at one edge of a token while it is being merged,
        each with the rank of the merge that consumes it."""
        seen = self._right if side else self._left
        if token not in seen:
            pieces, ends, piece = [], INFINITE, token
            while True:
                pieces.append((piece, ends))
                if piece not in self.parts:
                    break
                ends, piece = self.parts[piece][2], self.parts[piece][side]
            seen[token] = pieces
        return seen[token]

    def _merges_across(self, left: str, right: str, but: int = -1) -> bool:
        """Would a merge join a piece of `left` to a piece of `right`? It does if both
        pieces still stand when its turn comes; of equal merges the leftmost is first."""
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                rank = self.ranks.get((a, b))
                if rank is not None and rank != but and rank < a_ends and rank <= b_ends:
                    return True
        return False

    def _whole(self, token: str) -> bool:
        """Does the token's own text encode as this one token?"""
        if token not in self.parts:
            return len(token) == 1
        left, right, rank = self.parts[token]
        return self._whole(left) and self._whole(right) and not self._merges_across(left, right, rank)

    def compatible(self, left: str, right: str) -> bool:
        """Can `right` follow `left` in an encoding?"""
        pair = (left, right)
        if pair not in self._pairs:
            if len(self._pairs) > 500_000:
                self._pairs.clear()
            self._pairs[pair] = not self._merges_across(left, right)
        return self._pairs[pair]

    def prefixes(self, symbols: str) -> tuple[list[str], list[int]]:
        """For every prefix of a word, given as vocabulary symbols, its last token and its
        number of tokens."""
        pairs, compatible = self._pairs, self.compatible
        last, counts = [""] * (len(symbols) + 1), [0] * (len(symbols) + 1)
        for end, (size, token) in self.automaton.iter(symbols):
            end += 1
            if not last[end]:
                before = last[end - size]
                if not before or (known := pairs.get((before, token))) or known is None and compatible(before, token):
                    last[end] = token
                    counts[end] = counts[end - size] + 1
        return last, counts

    def encode_word(self, symbols: str) -> list[str]:
        """The tokens of one word, by following the last tokens back from its end."""
        last, tokens, end = self.prefixes(symbols)[0], [], len(symbols)
        while end:
            tokens.append(token := last[end])
            end -= len(token)
        tokens.reverse()
        return tokens


class Encoder:
    """Encodes whole texts as the tokenizer file describes: added tokens first, then
    normalisation, word splitting and the prefix programme. A text is cut at white
    space into chunks whose ids don't depend on their surroundings; recent chunks
    and words are remembered."""

    remembered = 250_000

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.lower = spec["normalizer"] is not None
        self._load(spec["model"])
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] if self.lower else WORDS
        if self.lower and (newer := newer_characters()):
            for kind in (r"\p{L}", r"\p{N}"):
                pattern = pattern.replace(kind, f"[{kind}--[{newer}]]")
        self.words = regex.compile(pattern, regex.V1).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.bytes = byte_symbols()
        self._chunks: dict[str, tuple[int, ...]] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _load(self, model: dict) -> None:
        self.vocabulary = Vocabulary(model)

    def _cut(self, text: str) -> list[str]:
        """Chunks of the text: words without white space where that is dropped, else
        words with the white space before them."""
        if self.lower:
            return regex.findall(r"\S+", text) if SEPARATORS.search(text) else text.split()
        if "\0" in text or SPACES.search(text):
            return regex.findall(r"\s*\S+|\s+", text)
        return text.replace(" ", "\0 ").split("\0")

    def _value(self, symbols: str) -> tuple[int, ...]:
        known = self.vocabulary.ids
        return tuple([known[t] for t in self.vocabulary.encode_word(symbols)])

    def _joined(self, words: list[tuple[int, ...]]) -> tuple[int, ...]:
        return tuple([i for word in words for i in word])

    def _added(self, token: str) -> tuple[int, ...]:
        return (self.added[token],)

    def _word(self, word: str) -> tuple[int, ...]:
        ids = self._words.get(word)
        if ids is None:
            names = self.bytes
            symbols = word if word.isascii() and word.isalpha() else "".join([names[b] for b in word.encode()])
            if self.vocabulary.suffix:
                symbols = symbols[:-1] + chr(WORD_END + ord(symbols[-1]))
            ids = self._value(symbols)
            remember(self._words, word, ids, self.remembered)
        return ids

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        if chunk.isalpha() or chunk[:1] == " " and chunk[1:].isalpha():
            return self._word(chunk)
        ids = self._joined([self._word(word) for word in self.words(chunk)])
        remember(self._chunks, chunk, ids, self.remembered)
        return ids

    def pieces(self, text: str | None) -> list[tuple[int, ...]]:
        """The ids of the text, chunk by chunk, in order."""
        pieces: list[tuple[int, ...]] = []
        for k, part in enumerate(self.special.split(text or "") if self.special else [text or ""]):
            if k % 2:
                pieces.append(self._added(part))
            elif part:
                if self.lower:
                    part = lowered(part)
                words, chunks = self._words.get, self._chunks.get
                pieces += [words(c) or chunks(c) or self._chunk(c) for c in self._cut(part)]
        return pieces

    def encode(self, text: str | None) -> list[int]:
        return [i for piece in self.pieces(text) for i in piece]

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null has none."""
        rows = [np.fromiter(chain.from_iterable(self.pieces(t.as_py())), "i4") for t in texts]
        ends = np.fromiter(accumulate(map(len, rows), initial=0), "i4")
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "i4"), *rows]))

    def forget(self) -> None:
        """Drop remembered words and chunks."""
        self._chunks.clear()
        self._words.clear()


class Decoder:
    """Turns lists of ids back into texts: the tokens' names joined by spaces, for vocabularies
    without a decoder; the bytes they stand for otherwise. Arrow looks all names up and
    joins them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.spaced = spec["normalizer"] is not None
        names = {i: t.encode() for t, i in spec["model"]["vocab"].items()}
        if not self.spaced:
            value = {c: b for b, c in enumerate(byte_symbols())}
            names = {i: bytes([value[c] for c in t]) for t, i in spec["model"]["vocab"].items() if value.keys() >= set(t)}
        names |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """A text for each list; null gives an empty one."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        joined = pc.binary_join(tokens, b" " if self.spaced else b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that were cut within a character
            return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


class PrefixCounter(Encoder):
    """Keeps, in place of ids, the exact token count at every byte of the text, for
    byte-level vocabularies that keep white space. Counts restart with each piece."""

    remembered = 1_000_000

    def _value(self, symbols: str) -> tuple[int, ...]:
        return tuple(self.vocabulary.prefixes(symbols)[1][1:])

    def _joined(self, words: list[tuple[int, ...]]) -> tuple[int, ...]:
        counts: list[int] = []
        for word in words:
            before = counts[-1] if counts else 0
            counts += [before + n for n in word]
        return tuple(counts)

    def _added(self, token: str) -> tuple[int, ...]:
        return (1,) * len(token.encode())

    def count(self, text: str | None, limit: int) -> tuple[int, int]:
        """The token count of the text, and how many of its first bytes take `limit`
        tokens at most."""
        pieces = [p for p in self.pieces(text) if p]
        total = sum([p[-1] for p in pieces])
        if total <= limit:
            return total, sum(map(len, pieces))
        left, fits = limit, 0
        for piece in pieces:
            if piece[-1] > left:
                return total, fits + max([k for k, n in enumerate(piece, 1) if n <= left], default=0)
            left, fits = left - piece[-1], fits + len(piece)
        return total, fits


class MergingEncoder(Encoder):
    """Gives the same ids by merging pairs in tiktoken, which takes less time for words not
    seen before; for callers that need nothing but ids. A word's end is written as a byte
    that no word has, and joining it to the last symbol is the first merge. Where white space
    is dropped, that is the line feed, so that many words can be merged as one text."""

    remembered = 500_000

    def _load(self, model: dict) -> None:
        suffix = model.get("end_of_word_suffix") or ""
        self.end = (b"\n" if self.lower else b"\xff") if suffix else b""
        value = {c: b for b, c in enumerate(byte_symbols())}

        def spelt(token: str) -> bytes:
            ends = suffix and token.endswith(suffix) and len(token) > len(suffix)
            return bytes([value[c] for c in (token[: -len(suffix)] if ends else token)]) + self.end * bool(ends)

        order = [bytes([b]) for b in range(256)] + [bytes([b]) + self.end for b in range(256) if suffix]
        order += [b"".join(map(spelt, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        # Added tokens are written in capitals, which no text in lower case has.
        self.marks = {t: str(i).translate(str.maketrans("0123456789", "ABCDEFGHIJ")) for t, i in self.added.items()}
        special = {f"{mark}\n": rank for rank, mark in enumerate(self.marks.values(), len(order))}
        self.merging = tiktoken.Encoding("merges", pat_str=r"[^\n]*\n", mergeable_ranks={t: r for r, t in enumerate(order)}, special_tokens=special)
        ids = {spelt(t): i for t, i in model["vocab"].items()}
        self.by_rank = [*[ids.get(t, -1) for t in order], *self.added.values()]

    def _word(self, word: str) -> tuple[int, ...]:
        ids = self._words.get(word)
        if ids is None:
            ranks, by_rank = self.merging._core_bpe.encode_single_piece(word.encode() + self.end), self.by_rank
            ids = tuple([by_rank[r] for r in ranks])
            remember(self._words, word, ids, self.remembered)
        return ids

    def _marked(self, text: str | None) -> str:
        """The text in lower case, its added tokens as words in capitals."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        return " ".join([self.marks[part] if k % 2 else lowered(part) for k, part in enumerate(parts)])

    def lists(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null has none. Where white space is dropped, Arrow finds the
        different chunks of all texts, and one call merges them: each of their words ends with
        a line feed, and each chunk with one more."""
        if self.end != b"\n":
            return super().lists(texts)
        split = pc.ascii_split_whitespace(pa.array((self._marked(t.as_py()) for t in texts), pa.string()))
        bounds, chunks = split.offsets, split.values.dictionary_encode()
        del split  # as large as the texts
        words = self.words
        spelt = [f"{c}\n\n" if c.isalpha() else "\n".join([*words(c), "\n"]) for c in chunks.dictionary.to_pylist()]
        ranks = self.merging.encode_to_numpy("".join(spelt), allowed_special="all")
        closing = ranks == ord("\n")
        ends = np.cumsum(~closing, dtype="i4")[closing]
        known = pa.ListArray.from_arrays(np.append(np.int32(0), ends), np.array(self.by_rank, "i4")[ranks[~closing]])
        found = known.take(chunks.indices)
        return pa.ListArray.from_arrays(found.offsets.take(bounds), found.values)


@lru_cache(maxsize=4)
def merging_encoder(definition: str) -> MergingEncoder:
    """One merging encoder per process and tokenizer definition."""
    return MergingEncoder(definition)


@lru_cache(maxsize=4)
def encoder(definition: str) -> Encoder:
    """One encoder per process and tokenizer definition."""
    return Encoder(definition)


@lru_cache(maxsize=4)
def decoder(definition: str) -> Decoder:
    """One decoder per process and tokenizer definition."""
    return Decoder(definition)


@lru_cache(maxsize=2)
def prefix_counter(definition: str) -> PrefixCounter:
    """One counter per process and tokenizer definition."""
    return PrefixCounter(definition)

"""Removing long repeated passages across documents, found by recompression.

Recompression names runs of a word, then pairs of neighbouring symbols, round
after round, so that a symbol stands for ever more words.  A name is a hash of
what it stands for: all tasks agree on it without a dictionary.  Whether two
neighbours pair up depends on their names alone, so equal passages get equal
symbols in their interior.

For every symbol the range of words that decided it is kept.  A window of
``WINDOW`` words can only repeat elsewhere if all symbols decided within it
do.  Spark finds the symbols that several texts share; the few windows made of
shared symbols are then compared word for word by a 96-bit hash, and each word
under a window that an earlier document has is removed.

Words are separated by ASCII white space and compared as they are.  Null and
empty texts have none.  Of exact copies with at least a window of words the
later ones lose everything; rows without an id count as last, and rows of one
id don't take anything from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.operators.universe import bounded_broadcast
from tickmetrics.session import stage

WINDOW = 50
ROUNDS = 7  # a symbol then stands for about seven words
CHUNK_WORDS = 200_000
LAST = (1 << 63) - 1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _A
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, (text or "").encode().split()), np.uint64)


class Parse:
    """Symbols of several texts, given as the joined hashes of their words.

    ``levels``: from the last round to single words, the names of the symbols
    that decide some window, with the first and one past the last window they
    lie in.  ``of_window``: the level that decides each window, -1 where none
    does (one word repeated throughout), -2 where a text has no window.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes)
        self.text_of = np.repeat(np.arange(len(sizes)), sizes)
        self.begins, n = ends - sizes, len(words)
        last_start = np.repeat(ends - WINDOW, sizes)
        self.of_window = np.where(np.arange(n) <= last_start, -1, -2).astype(np.int8)

        rounds = [self._runs(words)]
        for k in range(ROUNDS):
            rounds.append(self._pairs(*rounds[-1], k))
        self.levels = []
        for level, (names, low, high, _) in enumerate(reversed(rounds)):
            first, past = np.maximum(high - WINDOW, 0), low + 1
            inside = first < past
            names, first, past = names[inside], first[inside], np.minimum(past[inside], n)
            decided = (self.of_window == -1) & (self.covered(first, past) > 0)
            self.of_window[decided] = level
            before = np.concatenate([[0], np.cumsum(decided)])
            used = before[past] > before[first]
            self.levels.append((_mixed(names[used] + np.uint64(level)), first[used], past[used]))

    def covered(self, first: np.ndarray, past: np.ndarray) -> np.ndarray:
        """For each place, how many of the ranges hold it."""
        n = len(self.of_window)
        steps = np.bincount(first, minlength=n + 1) - np.bincount(past, minlength=n + 1)
        return np.cumsum(steps)[:n]

    def _runs(self, words):
        """Runs of one word; each is decided by itself and a word on either side."""
        n, texts = len(words), self.text_of
        new = np.ones(n, bool)
        new[1:] = (words[1:] != words[:-1]) | (texts[1:] != texts[:-1])
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, n))
        names = np.where(size > 1, _mixed(words[at] + size.astype(np.uint64) * _B), words[at])
        # beyond a text's edge stands nothing that a window could hold
        return names, self._edge(at - 1, texts[at], -1), self._edge(at + size, texts[at], 1) + 1, texts[at]

    def _edge(self, place, texts, side):
        """``place``, moved out of reach of all windows where it leaves its text."""
        n = len(self.text_of)
        outside = (place < 0) | (place >= n)
        outside |= self.text_of[np.clip(place, 0, max(n - 1, 0))] != texts if n else outside
        return np.where(outside, place + side * WINDOW, place)

    def _pairs(self, names, low, high, texts, k):
        """Joins each symbol on the left side of round ``k`` with a right-side follower."""
        n = len(names)
        if n < 2:
            return names, low, high, texts
        right = (_mixed(names) >> np.uint64(7 + k)) & np.uint64(1) == 1
        near = texts[1:] == texts[:-1]
        joins = np.append(~right[:-1] & right[1:] & near, False)
        # a left symbol is decided with its follower, a lone right one with the symbol before it
        far = np.int64(2 * WINDOW)
        next_low, next_high = np.append(low[1:], 0), np.append(high[1:], 0)
        same_next, same_before = np.append(near, False), np.insert(near, 0, False)
        next_low, next_high = np.where(same_next, next_low, low), np.where(same_next, next_high, high + far)
        before_low, before_high = np.insert(low[:-1], 0, 0), np.insert(high[:-1], 0, 0)
        before_low, before_high = np.where(same_before, before_low, low - far), np.where(same_before, before_high, high)
        low = np.minimum(low, np.where(right, before_low, next_low))
        high = np.maximum(high, np.where(right, before_high, next_high))
        names = np.where(joins, _mixed(names * _A + np.append(names[1:], np.uint64(0)) * _B), names)
        kept = np.insert(~joins[:-1], 0, True)
        return names[kept], low[kept], high[kept], texts[kept]


def window_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the WINDOW words from each place on."""
    out = []
    for salt in (_A, _B):
        part, width, factor = _mixed(words ^ salt), 1, int(salt)
        total, done, bits = None, 0, WINDOW
        while bits:
            if bits & 1:
                piece = part[done:]
                total = piece if total is None else total[: len(piece)] * np.uint64(factor) + piece[: len(total)]
                done += width
            bits >>= 1
            if bits:
                part = part[:-width] * np.uint64(factor) + part[width:]
                width, factor = 2 * width, factor * factor % (1 << 64)
        out.append(_mixed(total[: len(words) - WINDOW + 1]))
    return out[0].view(np.int64), (out[1] >> np.uint64(33)).astype(np.int32)


def _chunks(batches: Iterator[pa.RecordBatch], *columns: str):
    """Texts with at least a window of words, in chunks: the columns' values,
    the joined word hashes and the number of words of each."""
    held, words, total = [], [], 0
    for batch in batches:
        for text, *values in zip(*(batch[c].to_pylist() for c in ("text", *columns))):
            hashes = word_hashes(text)
            if len(hashes) < WINDOW:
                continue
            held.append(values)
            words.append(hashes)
            total += len(hashes)
            if total >= CHUNK_WORDS:
                yield held, np.concatenate(words), np.array([len(w) for w in words])
                held, words, total = [], [], 0
    if held:
        yield held, np.concatenate(words), np.array([len(w) for w in words])


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, name`` of every deciding symbol, once per text; name 0 asks for
    a text with windows that no symbol decides."""
    for held, words, sizes in _chunks(batches, "key"):
        parse, keys = Parse(words, sizes), np.array([h[0] for h in held], np.int64)
        names = [n for n, _, _ in parse.levels] + [np.zeros((parse.of_window == -1).sum(), np.uint64)]
        places = [f for _, f, _ in parse.levels] + [np.flatnonzero(parse.of_window == -1)]
        # a symbol's first window may start before its text; its last never does
        places[:-1] = [p - 1 for _, _, p in parse.levels]
        found = pd.DataFrame({"key": keys[parse.text_of[np.concatenate(places)]], "name": np.concatenate(names).view(np.int64)})
        yield pa.RecordBatch.from_pandas(found.drop_duplicates(), preserve_index=False)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, key, first, at``: hashes of the windows whose symbols are all shared."""
    for held, words, sizes in _chunks(batches, "key", "first", "shared"):
        parse = Parse(words, sizes)
        shared = np.unique(np.concatenate([np.array(h[2], np.int64) for h in held])).view(np.uint64)
        possible = parse.of_window != -2
        for level, (names, first, past) in enumerate(parse.levels):
            own = ~np.isin(names, shared)
            possible &= ~((parse.of_window == level) & (parse.covered(first[own], past[own]) > 0))
        at = np.flatnonzero(possible)
        a, b = window_hashes(words)
        text = parse.text_of[at]
        keys, firsts = (np.array([h[i] for h in held], np.int64)[text] for i in (0, 1))
        columns = [a[at], b[at], keys, firsts, (at - parse.begins[text]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "key", "first", "at"])


def _ranges(starts: pd.Series) -> pd.Series:
    """Window starts as the ranges of words they cover: first, past, first, past ..."""

    def of(at):
        at = np.sort(np.asarray(at))
        gap = np.flatnonzero(np.diff(at) > WINDOW)
        return np.column_stack([at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)] + WINDOW]).ravel()

    return starts.map(of)


def _cut(texts: pd.Series, ranges: pd.Series, later_copy: pd.Series) -> pd.DataFrame:
    out = []
    for text, cuts, copy in zip(texts, ranges, later_copy):
        words = (text or "").encode().split()
        n = len(words)
        if copy and n >= WINDOW:
            words = []
        elif cuts is not None:
            for first, past in reversed(np.asarray(cuts).reshape(-1, 2).tolist()):
                del words[first:past]
        out.append((n, n - len(words), b" ".join(words).decode()))
    return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``documents``;
    ``kept`` holds the remaining words, joined by one space."""
    rows = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("order"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
    )
    sizes = rows.groupBy("key").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    copies = stage(sizes.where("n > 1").drop("n"), "repeats-copies")
    rows = rows.join(bounded_broadcast(copies), "key", "left").withColumn("first", F.coalesce("first", "order"))
    texts = rows.where(F.col("order") == F.col("first")).select("text", "key", "first")

    symbols = stage(texts.select("text", "key").mapInArrow(_symbols, "key long, name long"), "repeats-symbols")
    shared = symbols.groupBy("name").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b or name = 0")
    shared = symbols.join(shared.select("name"), "name").groupBy("key").agg(F.collect_set("name").alias("shared"))
    shared = stage(shared, "repeats-shared")

    windows = texts.join(bounded_broadcast(shared), "key").select("text", "key", "first", "shared")
    windows = stage(windows.mapInArrow(_candidates, "a long, b int, key long, first long, at int"), "repeats-windows")
    earliest = windows.groupBy("a", "b").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
    later = windows.join(earliest.where("earliest < latest"), ["a", "b"]).where("first > earliest")
    starts = later.groupBy("key").agg(F.collect_set("at").alias("at"))
    cuts = stage(starts.select("key", F.pandas_udf(_ranges, "array<int>")("at").alias("cuts")), "repeats-cuts")

    cut = F.pandas_udf(_cut, "n_words long, n_removed long, kept string")
    cut = rows.join(bounded_broadcast(cuts), "key", "left").select(
        "doc_id", cut("text", "cuts", F.col("order") > F.col("first")).alias("cut")
    )
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", "cut.kept")

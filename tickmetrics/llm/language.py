"""Language identification by character language models.

One interpolated Kneser-Ney model per language gives every character's
probability after the three before it; a text gets the language whose model
has the lowest cross-entropy per character.  The models share one sorted
array of n-gram hashes per order, with a column of log-probabilities per
language, so that a character is looked up once for all languages.

Letters are compared in lower case and everything between words counts as one
space.  Texts without letters, and nulls, have no language (``und``).  A text
whose cross-entropy lies far above what its language's own texts reach is not
``accepted``: it is probably in none of the learned languages.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
SYMBOLS = 1 << 16  # an unseen character has this share of what unigrams leave over
SAMPLE_DOCS = 1_000  # documents learned from, per language, on average
SAMPLE_CHARS = 4_000_000  # their length, per language, beyond which no more are taken
SAMPLE_TEXT = 100_000  # characters of one text
LEAST_DOCS = 8  # draws of every language that always count
CHUNK_CHARS = 1 << 18
REJECT_SIGMAS = 6.0
UNKNOWN = "und"
SPACE, START = 32, 0

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


@lru_cache(maxsize=1)
def _fold() -> np.ndarray:
    """For every code point its lower-case letter, itself if a mark, else a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
        elif i > 0x2FF and unicodedata.category(c)[0] == "M":
            table[i] = i
    return table


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of all texts, each after ORDER - 1 start symbols, and the texts' first places."""
    raw = np.frombuffer(("\n" * (ORDER - 1)).join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = _fold()[raw]
    ends = np.cumsum([len(t) + ORDER - 1 for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    for k in range(ORDER - 1):
        folded[begins + k] = START
    kept = folded != SPACE
    kept[1:] |= folded[:-1] != SPACE
    return folded[kept], np.concatenate([[0], np.cumsum(kept)])[begins]


def _hashes(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 1 to ORDER the hash of the k symbols that end at each place."""
    wide, out = symbols.astype(np.uint64) + np.uint64(1), []
    total = np.zeros(len(wide), np.uint64)
    for k in range(ORDER):
        total = total.copy()
        total[k:] += wide[: len(wide) - k] * _FACTORS[k]
        out.append(total)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class LanguageModel:
    """``grams[k]``: sorted hashes of the (k+1)-grams of all languages and, per
    language, their log-probabilities; ``backoff[k]``: likewise for contexts of
    k symbols, the log-weight of the next shorter context."""

    languages: tuple[str, ...]
    grams: tuple[tuple[np.ndarray, np.ndarray], ...]
    backoff: tuple[tuple[np.ndarray, np.ndarray], ...]
    limits: np.ndarray  # highest accepted cross-entropy per language
    sharpness: float  # turns differences in log-likelihood into a probability

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in each language, and the number of characters."""
        symbols, begins = _symbols(texts)
        hashes = _hashes(symbols)
        logs = np.zeros((len(symbols), len(self.languages)), np.float32)
        left = np.flatnonzero(symbols != START)
        for k in range(ORDER - 1, -1, -1):
            keys, values = self.grams[k]
            at, hit = _find(keys, hashes[k][left])
            logs[left[hit]] += values[at[hit]]
            left = left[~hit]
            keys, values = self.backoff[k]
            if k:
                at, hit = _find(keys, hashes[k - 1][left - 1])
                logs[left[hit]] += values[at[hit]]
            else:
                logs[left] += values[0] - np.float32(np.log(SYMBOLS))
        sizes = np.diff(np.concatenate([begins, [len(symbols)]])) - (ORDER - 1)
        return -np.add.reduceat(logs, begins, axis=0, dtype=np.float64) / np.maximum(sizes, 1)[:, None], sizes

    def predict(self, texts) -> pd.DataFrame:
        """``lang, score, accepted`` of each text."""
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not self.languages:
            return out
        at = 0
        while at < len(lettered):
            chunk, chars = [], 0
            while at < len(lettered) and (not chunk or chars < CHUNK_CHARS):
                chunk.append(lettered[at])
                chars += len(texts[lettered[at]])
                at += 1
            entropy, sizes = self.entropies([texts[i] for i in chunk])
            best = entropy.argmin(1)
            gap = (entropy - entropy.min(1, keepdims=True)) * sizes[:, None] * self.sharpness
            out.loc[chunk, "lang"] = [self.languages[b] for b in best]
            out.loc[chunk, "score"] = 1 / np.exp(-gap).sum(1)
            out.loc[chunk, "accepted"] = entropy.min(1) <= self.limits[best]
        return out


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum and the number of their values."""
    found, of = np.unique(keys, return_inverse=True)
    return found, np.bincount(of, values, len(found)), np.bincount(of, minlength=len(found))


def _train(samples: list[list[str]]) -> tuple[tuple, tuple]:
    """Log-probabilities and back-off weights of all orders, a column per language."""
    counted = []  # per language and order: n-gram, its context, its suffix, its count
    for texts in samples:
        symbols, _ = _symbols(texts)
        hashes, orders, suffixes = _hashes(symbols), [None] * ORDER, None
        for k in range(ORDER - 1, -1, -1):
            places = np.flatnonzero(symbols != START)
            found, first, count = np.unique(hashes[k][places], return_index=True, return_counts=True)
            if suffixes is not None:  # below the top, count the different symbols before
                known, count = np.unique(suffixes, return_counts=True)
                assert len(known) == len(found)
            first = places[first]
            context = hashes[k - 1][first - 1] if k else np.zeros(len(found), np.uint64)
            suffixes = hashes[k - 1][first] if k else None
            orders[k] = (found, context, suffixes, count.astype(float))
        counted.append(orders)

    grams, backoff = [], []
    for k in range(ORDER):
        keys = np.unique(np.concatenate([o[k][0] for o in counted]))
        contexts = np.unique(np.concatenate([o[k][1] for o in counted]))
        weights = np.ones((len(contexts), len(samples)))
        context, suffix = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
        own = np.zeros((len(keys), len(samples)))
        for j, orders in enumerate(counted):
            found, ctx, suf, count = orders[k]
            at = np.searchsorted(keys, found)
            context[at], suffix[at] = ctx, suf if k else 0
            known, total, types = _sums(ctx, count)
            weights[np.searchsorted(contexts, known), j] = DISCOUNT * types / total
            own[at, j] = (count - DISCOUNT) / total[np.searchsorted(known, ctx)]
        shorter = np.exp(grams[-1][1][np.searchsorted(grams[-1][0], suffix)]) if k else 1 / SYMBOLS
        chance = own + weights[np.searchsorted(contexts, context)] * shorter
        grams.append((keys, np.log(chance).astype(np.float32)))
        backoff.append((contexts, np.log(weights).astype(np.float32)))
    return tuple(grams), tuple(backoff)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Trains on four fifths of the texts; the rest set the limits and the scores' scale."""
    usable = [(t, lang) for t, lang in zip(texts, languages) if t and lang is not None and any(map(str.isalpha, t))]
    names = tuple(sorted({lang for _, lang in usable}))
    if not names:
        return LanguageModel((), (), (), np.zeros(0), 1.0)
    by = {name: [t for t, lang in usable if lang == name] for name in names}
    learned = {name: [t for i, t in enumerate(own) if i % 5 or len(own) < 5] for name, own in by.items()}
    grams, backoff = _train([learned[name] for name in names])
    model = LanguageModel(names, grams, backoff, np.zeros(len(names)), 1.0)

    limits, gaps = np.zeros(len(names)), []
    for j, name in enumerate(names):
        entropy, sizes = model.entropies(by[name][::5])
        limits[j] = entropy[:, j].mean() + max(REJECT_SIGMAS * entropy[:, j].std(), 0.5)
        gaps.append((entropy - entropy[:, [j]]) * sizes[:, None])
    gap = np.concatenate(gaps)
    scales = 2.0 ** np.arange(-10, 1)
    loss = [np.logaddexp.reduce(-gap * s, axis=1).mean() for s in scales]
    return LanguageModel(names, grams, backoff, limits, float(scales[int(np.argmin(loss))]))


def fit_on_documents(documents: DataFrame) -> LanguageModel:
    """Trains on a bounded sample of ``text, lang``; nulls are ignored.

    A hash of the text picks about ``SAMPLE_DOCS`` documents of each language,
    of which at most about ``SAMPLE_CHARS`` characters are used.  However few or
    long they are, ``LEAST_DOCS`` draws of each language always count.  Copies
    of a text count once, and its first ``SAMPLE_TEXT`` characters are enough.
    """
    hashed = F.xxhash64("text")
    draws = [F.xxhash64(hashed, F.lit(i)) for i in range(LEAST_DOCS)]
    known = documents.where("text is not null and lang is not null").select("text", "lang")
    totals = [F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"), F.array(*map(F.min, draws)).alias("least")]
    sizes = known.groupBy("lang").agg(*totals).collect()
    if not sizes:
        return fit([], [])
    shares = {r["lang"]: min(1.0, SAMPLE_DOCS / r["n"], SAMPLE_CHARS / max(r["chars"], 1)) for r in sizes}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    least = F.create_map(*[x for r in sizes for x in (F.lit(r["lang"]), F.array(*map(F.lit, r["least"])))])
    draw = hashed.bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    picked = (draw < share[F.col("lang")]) | F.arrays_overlap(F.array(*draws), least[F.col("lang")])
    sample = known.where(picked).select(F.left("text", F.lit(SAMPLE_TEXT)).alias("text"), "lang").distinct()
    rows = sample.toPandas().sort_values(["lang", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify(model: LanguageModel, text: Column | str) -> Column:
    """``lang, score, accepted`` of ``text`` as a struct; never null."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def found(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    return found(text)

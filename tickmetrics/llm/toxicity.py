"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text.  A window
of text that compresses better with the toxic dictionary than with the
ordinary one resembles toxic text; a document's score is a calibrated
function of its windows' gains in bytes.

Before compression every word is cut into pieces of up to four characters and
each piece is written as a fixed 8-byte code.  A code compresses only when the
dictionary holds that very piece, so lengths measure shared vocabulary instead
of letter statistics.  Pieces that both classes use alike say nothing about
the class and are left out of the dictionaries' training samples.

Null and empty texts, and texts without letters or digits, have no gain and
score like any text without toxic vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_DOCS = 4_000  # labelled documents learned from, per class
SAMPLE_CHARS = 40_000_000  # and their total length, per class
WINDOW_CODES = 64  # pieces per compressed window
DICTIONARY_BYTES = 8_192
LEVEL = 3
CONTRAST = 8.0  # a piece must be this many times likelier in its own class
CACHE_CODES = 500_000

_PIECE = re.compile(r" ?\w{1,4}")


class _Codes(dict):
    """Piece of text to its 8-byte code, kept per process."""

    def __missing__(self, piece: str) -> bytes:
        code = self[piece] = xxhash.xxh64_digest(piece)
        return code


_codes = _Codes()


def piece_codes(text: str | None) -> list[bytes]:
    """The codes of all pieces of ``text``; a word's first piece has its own code."""
    if len(_codes) > CACHE_CODES:
        _codes.clear()
    pieces = _PIECE.findall(" " + (text or "").lower().replace("\n", " "))
    return list(map(_codes.__getitem__, pieces))


def _windows(codes: list[bytes]) -> Iterator[bytes]:
    for i in range(0, len(codes), WINDOW_CODES):
        yield b"".join(codes[i : i + WINDOW_CODES])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if known:
        known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _train(samples: list[bytes]) -> bytes:
    """A trained dictionary; the joined samples where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=16, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration of their difference.

    ``weights`` are the intercept and the weights of a document's largest and
    mean window gain, on a logistic scale.
    """

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float]

    def gains(self, texts) -> np.ndarray:
        """Largest and mean gain in bytes over each text's windows."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            gain = [len(ordinary.compress(w)) - len(toxic.compress(w)) for w in _windows(piece_codes(text))]
            if gain:
                out[i] = max(gain), sum(gain) / len(gain)
        return out

    def score(self, texts) -> np.ndarray:
        return _logistic(self.gains(texts), np.array(self.weights))


def _logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method."""
    ones = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(ones.shape[1])
    for _ in range(steps):
        p = _logistic(x, w)
        hessian = (ones * (p * (1 - p))[:, None]).T @ ones + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, ones.T @ (y - p) - ridge * w)
    return w


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Trains on labelled texts: dictionaries on three quarters, calibration on the rest.

    With one class only, the model scores every text with the smoothed share
    of toxic texts.
    """
    y = np.array(toxic, dtype=float)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    prior = (float(np.log(rate / (1 - rate))), 0.0, 0.0)
    if len(set(toxic)) < 2:
        return ToxicityModel(b"", b"", prior)

    held = np.array([xxhash.xxh64_intdigest(t or "", seed=1) % 4 == 0 for t in texts])
    if min(y[held].sum(), (1 - y[held]).sum(), y[~held].sum(), (1 - y[~held]).sum()) < 1:
        held[:] = False  # too few texts to split: calibrate on the training texts
    documents = {c: [piece_codes(t) for t, v, h in zip(texts, toxic, held) if v == c and not h] for c in (0, 1)}
    seen = {c: Counter(code for d in documents[c] for code in set(d)) for c in documents}
    dictionaries = {}
    for c, own in seen.items():
        other, n, m = seen[1 - c], len(documents[c]), len(documents[1 - c])
        least = min(5, 2 + n // 20)  # one text alone says nothing about its class
        kept = {k for k, v in own.items() if v >= least and v / n >= CONTRAST * (other[k] + 0.5) / (m + 1)}
        samples = [w for d in documents[c] for w in _windows([k for k in d if k in kept])]
        dictionaries[c] = _train(samples)
    model = ToxicityModel(dictionaries[1], dictionaries[0], prior)
    rest = held if held.any() else ~held
    x = model.gains([t for t, h in zip(texts, rest) if h])
    return ToxicityModel(model.toxic, model.ordinary, tuple(map(float, _calibrate(x, y[rest]))))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on a bounded sample of the documents that ``labels`` marks.

    ``documents``: doc_id, text.  ``labels``: doc_id, toxic (0/1; rows with a
    null are ignored, and a document with several labels is toxic if any says
    so).  At most ``SAMPLE_DOCS`` documents and about ``SAMPLE_CHARS``
    characters of each class reach the driver.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        part = marked.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(SAMPLE_DOCS)
        chosen = part if chosen is None else chosen.unionByName(part)
    running = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(order, "doc_id", F.xxhash64("text")))
    sample = (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")  # at most two classes of SAMPLE_DOCS rows
        .select("text", "toxic", (running - F.length("text")).alias("before"))
        .where(F.col("before") < SAMPLE_CHARS)
        .select("text", F.col("toxic").cast("int").alias("toxic"))
        .toPandas()
    )
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Probability, 0 to 1, that ``text`` is toxic; never null."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)

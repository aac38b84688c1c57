"""Document fingerprints that tell how much of one text another contains.

A fingerprint keeps every hash of a text's 16-character shingles below a fixed
fraction of the hash range.  Texts of any length are sampled at the same rate,
so containment can be estimated between very unequal ones, and the
fingerprint of a collection is the union of its members'.  A short text would
keep next to nothing that way: the ``FLOOR`` smallest hashes are kept in any
case, and two fingerprints are compared below the limit that both fill.

A text shorter than a shingle is one shingle; null and empty texts have none,
and an empty fingerprint.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SHINGLE_CHARS = 16
FRACTION = 1 / 8
FLOOR = 48
RANGE = 1 << 40  # hashes have five bytes

_STEP = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _shingle_hashes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return points
    # sums over 1, 2, 4, 8 and 16 characters, each made of two of the size before
    rolled, width, factor = points + np.uint64(1), 1, _STEP
    while width < SHINGLE_CHARS and len(rolled) > width:
        rolled = rolled[:-width] * np.uint64(factor) + rolled[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    if width < SHINGLE_CHARS:  # a shorter text is one shingle
        rolled = np.array([np.bitwise_xor.reduce(_mixed(points * np.uint64(_STEP) + np.arange(len(points), dtype=np.uint64)))])
    return _mixed(rolled)


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes of one text, sorted."""
    hashes = _shingle_hashes(text or "") >> np.uint64(24)
    limit = np.uint64(int(RANGE * FRACTION))
    kept = np.unique(hashes[hashes < limit])
    if len(kept) >= FLOOR:
        return kept
    return np.unique(hashes)[:FLOOR]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two texts together."""
    limit = min(_limit(a), _limit(b))
    both = np.union1d(a, b)
    return both[both < limit]


def _limit(kept: np.ndarray) -> int:
    """Below this value the fingerprint holds every hash of its text."""
    if len(kept) < FLOOR:
        return RANGE
    return max(int(RANGE * FRACTION), int(kept[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that occur in ``b``, 0 to 1.

    Two empty fingerprints contain each other; with nothing of ``a`` below
    the common limit the estimate is 0.
    """
    if not len(a):
        return float(not len(b))
    limit = min(_limit(a), _limit(b))
    own = a[a < limit]
    return float(np.isin(own, b, assume_unique=True).mean()) if len(own) else 0.0


def to_text(kept: np.ndarray) -> str:
    """The fingerprint as base64 of its five-byte hashes."""
    raw = kept.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    return base64.b64encode(raw.tobytes()).decode()


def from_text(value: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(value), np.uint8).reshape(-1, 5)
    return np.pad(raw, ((0, 0), (0, 3))).view("<u8").ravel()


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Compares every document with an edited copy and with the next document.

    Documents are taken in descending doc_id order; after the last comes the
    first, rows without an id come last, and rows of one id follow each other
    by a hash of their texts.  The edited copy has its last third replaced by
    as many characters from the start of the next document.

    Rows are dealt into ranges of doc_id, each with a copy of the row that
    starts the next range, so that texts are shuffled once and every range is
    read as a stream.  Only the ranges' bounds and first ids reach the driver.
    """
    spark = documents.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at")
    )
    bounds = np.unique(rows.stat.approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.25 / ranges))

    @F.pandas_udf("int")
    def range_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, at.to_numpy(np.float64)).astype(np.int32))

    firsts = rows.select("at", range_of("at").alias("range")).groupBy("range").agg(F.max("at").alias("at"))
    firsts = sorted(((r["range"], r["at"]) for r in firsts.collect()), reverse=True)
    following = [(before, at) for (before, _), (_, at) in zip(firsts, firsts[1:] + firsts[:1])]
    starts = spark.createDataFrame(following, "range int, at long")  # one row per range
    guests = rows.join(F.broadcast(starts), "at").select("doc_id", "text", "at", "range", F.lit(True).alias("guest"))
    dealt = rows.select("doc_id", "text", "at", range_of("at").alias("range"), F.lit(False).alias("guest"))
    ordered = dealt.unionByName(guests).repartition("range")
    ordered = ordered.sortWithinPartitions("range", "guest", F.desc("at"), F.xxhash64("text"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, out = None, []
        for batch in batches:
            fields = zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "range", "guest")))
            for doc_id, text, of, guest in fields:
                text = text or ""
                if before and before[2] == of:
                    # of several guests only the first follows
                    kept = sketch(text)
                    out.append(_comparison(*before[:2], before[3], text, kept))
                else:
                    kept = None if guest else sketch(text)
                before = None if guest else (doc_id, text, of, kept)
                if len(out) == 1_000:
                    yield pa.RecordBatch.from_pylist(out, result)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, result)

    kind = documents.schema["doc_id"].dataType
    result = pa.schema(
        [("doc_id", to_arrow_type(kind)), ("n_chars", pa.int64()), ("edited_sha256", pa.string())]
        + [("fingerprint", pa.string()), ("edited_fingerprint", pa.string())]
        + [("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return ordered.select("doc_id", "text", "range", "guest").mapInArrow(
        compared,
        f"doc_id {kind.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def _comparison(doc_id, text: str, kept: np.ndarray, following: str, next_kept: np.ndarray) -> dict:
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[:cut]
    edited_kept = sketch(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": to_text(kept),
        "edited_fingerprint": to_text(edited_kept),
        "near_edited": containment(kept, edited_kept),
        "near_next": containment(kept, next_kept),
    }

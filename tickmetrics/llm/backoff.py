"""Language-model scores of documents by stupid backoff over corpus counts.

Every word is scored by how often it follows the words before it in the rest
of the corpus.  Where that wording occurs nowhere else, the first of the words
before is left out, at ``BACKOFF`` times the chance, down to the word's own
frequency.  A document's score is the mean base-10 logarithm over its words;
the less usual its wording, the lower.

Counts cover all documents, all words and all wordings of up to ``LONGEST``
words, each by a 64-bit hash.  Texts are kept in chunks.  A chunk sends its
different hashes with their counts to the ranges of hashes they fall in, where
all chunks' counts are summed, and gets back the sums in the order of its own
hashes.  A common wording is thus sent once per chunk, not once per text, and
no task or machine holds more than a range of the counts.  Wordings of each
length are summed in a step of their own, so that the hashes of only one length
take up disk at a time.

Words are compared in lower case (A-Z) without ASCII punctuation.  Texts
without words, and nulls, have no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickmetrics.session import stage, stage_for_now

LONGEST = 3
BACKOFF = 0.4
CHUNK_WORDS = 1_500_000  # the fewer chunks, the fewer repeated wordings are sent, but the more memory each takes
RANGE_HASHES = 1 << 21  # at most about so many hashes of all chunks meet in one range
LEAST_RANGE_BITS = 9

_START = np.uint64(0xD6E8FEB86659FD93)  # stands before a text's first word
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def _pack(values: np.ndarray) -> bytes:
    """Compresses whole numbers, all their lowest bytes first.

    The five lower bytes are compressed apart from the rest: of the steps between
    hashes they are random, and would hide how alike the upper bytes are.
    """
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    lower, upper = (pa.compress(part.tobytes(), "zstd", asbytes=True) for part in (planes[:5], planes[5:]))
    return len(values).to_bytes(8, "little") + len(lower).to_bytes(8, "little") + lower + upper


def _unpack(data: bytes) -> np.ndarray:
    n, middle = (int.from_bytes(data[at : at + 8], "little") for at in (0, 8))
    lower = pa.decompress(data[16 : 16 + middle], 5 * n, "zstd", asbytes=True)
    upper = pa.decompress(data[16 + middle :], 3 * n, "zstd", asbytes=True)
    planes = np.frombuffer(lower + upper, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def chunks_of(documents: DataFrame) -> DataFrame:
    """``chunk, ids, sizes, n, vocabulary, words``: the texts' words as places in
    the chunk's vocabulary of hashes, the most frequent first."""
    kind = documents.schema["doc_id"].dataType
    schema = pa.schema(
        [("ids", pa.list_(to_arrow_type(kind))), ("sizes", pa.binary()), ("n", pa.int64())]
        + [("vocabulary", pa.binary()), ("words", pa.binary())]
    )

    def chunk(ids: list, sizes: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, at, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        row = {"ids": ids, "sizes": _pack(np.array(sizes)), "n": len(at)}
        return pa.RecordBatch.from_pylist([row | {"vocabulary": _pack(words[order]), "words": _pack(place[at])}], schema)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, hashes, n = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = (text or "").encode().lower().translate(None, _PUNCTUATION).split()
                ids.append(doc_id)
                sizes.append(len(words))
                hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                n += len(words)
                if n + len(ids) >= CHUNK_WORDS:
                    yield chunk(ids, sizes, hashes)
                    ids, sizes, hashes, n = [], [], [], 0
        if ids:
            yield chunk(ids, sizes, hashes)

    found = documents.select("doc_id", "text").mapInArrow(
        chunks, f"ids array<{kind.simpleString()}>, sizes binary, n long, vocabulary binary, words binary"
    )
    return found.withColumn("chunk", F.monotonically_increasing_id())


def _wordings(row: dict, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of a chunk, by length: its texts' sizes, each word's place in its text, and
    the hashes of the wordings that end at each word."""
    sizes = _unpack(row["sizes"]).astype(np.int64)
    words = _unpack(row["vocabulary"])[_unpack(row["words"]).astype(np.int64)]
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = words
    yield sizes, place, hashes
    for n in range(2, longest + 1):
        before = np.roll(hashes, 1)
        before[place == 0] = _START + np.uint64(n)
        hashes = before * _STEP + words
        yield sizes, place, hashes


def count_wordings(chunks: DataFrame, length: int, range_bits: int) -> DataFrame:
    """``chunk, length, range, totals``: the corpus counts of each chunk's different
    wordings of ``length`` words, in the order of their hashes."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            for _, _, hashes in _wordings(row, length):
                pass  # the last ones are those of the full length
            hashes, counts = np.unique(hashes, return_counts=True)
            ranges, first = np.unique(hashes >> np.uint64(64 - range_bits), return_index=True)
            bounds = [*first.tolist(), len(hashes)]
            steps = np.diff(hashes, prepend=np.uint64(0))
            steps[first] = hashes[first]
            parts = [slice(a, b) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(ranges.astype(np.int64)),
                "chunk": pa.array([row["chunk"]] * len(parts), pa.int64()),
                "steps": pa.array([_pack(steps[p]) for p in parts], pa.binary()),
                "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary()),
            })

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in groupby(_rows(batches), itemgetter("range")):
            rows = [(r["chunk"], np.cumsum(_unpack(r["steps"]), dtype=np.uint64), _unpack(r["counts"])) for r in rows]
            _, at = np.unique(np.concatenate([r[1] for r in rows]), return_inverse=True)
            totals = np.bincount(at, np.concatenate([r[2] for r in rows])).astype(np.int64)[at]
            parts = np.split(totals, np.cumsum([len(r[1]) for r in rows])[:-1])
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([r[0] for r in rows], pa.int64()),
                "range": pa.array([number] * len(rows), pa.int64()),
                "totals": pa.array([_pack(p) for p in parts], pa.binary()),
            })

    counts = chunks.select("chunk", "sizes", "vocabulary", "words").mapInArrow(
        sent, "range long, chunk long, steps binary, counts binary"
    )
    dealt = counts.repartition("range").sortWithinPartitions("range")
    return dealt.mapInArrow(summed, "chunk long, range long, totals binary").withColumn("length", F.lit(length))


def _elsewhere(wording: np.ndarray, everywhere: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each word's wording occurs outside its text."""
    out, more = np.zeros(len(wording), np.int64), everywhere > 1
    key = text[more] * (int(wording.max(initial=0)) + 1) + wording[more]
    _, at, own = np.unique(key, return_inverse=True, return_counts=True)
    out[more] = everywhere[more] - own[at]
    return out


def _scores(row: dict, totals: dict[int, np.ndarray], n_words: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and scores of a chunk's texts.  ``totals`` has the wordings' counts by length."""
    for n, (sizes, place, hashes) in enumerate(_wordings(row, longest), 1):
        wording = np.unique(hashes, return_inverse=True)[1]
        everywhere = totals.get(n, np.zeros(0, np.int64))[wording]
        if n == 1:
            text = np.repeat(np.arange(len(sizes)), sizes)
            chance = everywhere / n_words
        else:
            elsewhere = _elsewhere(wording, everywhere, text)
            context = np.where(place == 0, n_words, np.roll(shorter, 1))
            longer = np.where(elsewhere > 0, elsewhere / context, BACKOFF * chance)
            chance = np.where(place >= n - 2, longer, chance)  # nothing stands before the start
        shorter = everywhere
    return sizes, np.bincount(text, np.log10(chance), len(sizes)) / np.maximum(sizes, 1)


def score_documents(documents: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, score`` for every row of ``documents``."""
    kind = documents.schema["doc_id"].dataType
    chunks = stage(chunks_of(documents), "backoff-chunks")
    n_words = chunks.agg(F.sum("n")).first()[0] or 0
    range_bits = max(LEAST_RANGE_BITS, (n_words // RANGE_HASHES).bit_length())
    both = chunks.drop("n").withColumns({"length": F.lit(0), "range": F.lit(-1).cast("long")})
    for length in range(1, longest + 1):
        totals, _ = stage_for_now(count_wordings(chunks, length, range_bits), f"backoff-{length}")
        both = both.unionByName(totals, allowMissingColumns=True)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter("chunk")):
            row = next(rows)  # the chunk itself, before its totals
            totals = {n: np.concatenate([_unpack(r["totals"]) for r in of]).astype(np.int64) for n, of in groupby(rows, itemgetter("length"))}
            sizes, scores = _scores(row, totals, n_words, longest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], to_arrow_type(kind)), pa.array(sizes), pa.array(scores, mask=sizes == 0)],
                ["doc_id", "n_words", "score"],
            )

    dealt = both.repartition("chunk").sortWithinPartitions("chunk", "length", "range")
    return dealt.mapInArrow(scored, f"doc_id {kind.simpleString()}, n_words long, score double")

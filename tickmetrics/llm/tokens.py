"""Token ids as Parquet list columns, in document order.

A token table holds one row per document in ascending doc_id order, part
file after part file: ``doc_id, part, offset, n_tokens, ids``.  ``offset``
counts the ids before the document in its part; the start in the whole table
follows from the parts' totals, one row per file.  Row groups and pages are
kept small and carry Parquet's column and offset indexes, so that a reader
who wants a range of documents, or only their lengths, reads little else.
Ids are dictionary-encoded (the default; a page then needs about as many
bits per id as the vocabulary's logarithm) or delta-encoded.

Null texts are empty; every document ends with ``end_id``.  Rows with a null
doc_id come first.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CACHE_BYTES = 64 << 20  # encoded words kept per Python process
ENTRY_BYTES = 180  # what a word takes besides its own bytes and ids
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000

ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.writer.version": "v1"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _Words(dict):
    """Ids of single words of one tokenizer, learned as texts need them.

    Where the tokenizer lowers case and parts letters from the marks behind
    them, texts are lowered and parted first, which leaves far fewer different
    words; those of letters alone then go straight to the tokenizer's model.  A
    trial at the start tells whether this tokenizer is of that kind.
    """

    LETTERS = re.compile("[a-zß-öø-ÿA-ZÀ-ÖØ-Þ]+")
    MARKS = re.compile(rb"(?<=[a-z])[!-&(-/:-@\[-`{-~]")
    TRIAL = "Plain wordings,** of LETTERS; (and marks)! x-ray ÉTÉ, où naïve Größen; ÿ"

    def __init__(self, path: str):
        self.tokenizer, self.model = _tokenizer(path), _tokenizer(path).model
        self.size, self.simple = 0, False
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content.encode().lower() for token in added]  # not to be parted, nor made by lowering
        whole = self._whole(self.TRIAL)
        split = getattr(self.tokenizer.pre_tokenizer, "pre_tokenize_str", lambda text: [])
        letters = filter(self.LETTERS.fullmatch, map(chr, range(256)))
        self.written = {ord(c): "".join(piece for piece, _ in split(c)) for c in letters}  # as the model reads them
        self.simple = True
        self.simple = self.encode([self.TRIAL]) == [whole]
        self.clear()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self.simple and self.LETTERS.fullmatch(text):
            found = [t.id for t in self.model.tokenize(text.lower().translate(self.written))]
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            ids = self._whole(text)
        self[word] = ids
        self.size += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for text in texts:
            if self.size > CACHE_BYTES:
                self.clear()
                self.size = 0
            data = (text or "").encode()
            if self.simple:
                lower = data.lower()
                if not any(token in lower for token in self.added):
                    data = self.MARKS.sub(rb" \g<0>", lower)
            out.append(b"".join(map(self.__getitem__, data.split())))
        return out


_words = lru_cache(maxsize=1)(_Words)


def encode(texts: list[str | None], path: str, by_word: bool) -> list[bytes]:
    """Ids of each text as little-endian 32-bit integers.

    ``by_word`` encodes every different word once and joins the results.  It
    equals encoding whole texts where the tokenizer drops white space.
    """
    if by_word:
        return _words(path).encode(texts)
    found = _tokenizer(path).encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids, "<i4").tobytes() for e in found]


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    encoding: str = "dictionary",
) -> None:
    """Encodes every text of ``documents`` (doc_id, text) into a token table at ``path``.

    Range partitions by doc_id keep the order without one task seeing all rows.
    """
    end = np.array([end_id], "<i4").tobytes()
    kind = documents.schema["doc_id"].dataType

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                ids = [x + end for x in encode(batch["text"].to_pylist(), tokenizer_file, by_word)]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = sizes.cumsum()
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")),
                )
                columns = [batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes + offset)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sizes), lists], ["doc_id", "part", "offset", "n_tokens", "ids"]
                )
                offset += int(ends[-1])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    rows = ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(
        encoded, f"doc_id {kind.simpleString()}, part int, offset long, n_tokens long, ids array<int>"
    )
    settings = ENCODINGS[encoding] | {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        "compression": "zstd",
    }
    rows.write.options(**settings).parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids`` of a token table.

    ``start`` is the number of ids of all documents before.  Filters on
    doc_id reach the row groups and pages; without ids only lengths are read.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    running = F.sum("total").over(Window.orderBy("part")) - F.col("total")  # one row per part file
    bases = totals.select("part", running.alias("base"))
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", *["ids"] * with_ids
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the checksum of each document's
    ids as little-endian unsigned 32-bit integers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            raw = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            cuts = lists.offsets.to_pylist()
            sums = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            kept = [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(kept, ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(summed, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")

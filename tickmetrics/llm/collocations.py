"""Collocations: phrases of two to ``LONGEST`` words that occur more often than their parts suggest.

Words get ids in order of their frequency.  A chunk of texts is a sequence of
such ids, and its pairs of neighbours are counted in tiles of the square that
the ids span: a tile with many pairs by direct addressing (a dense bincount),
the sparse rest as a sorted list of coordinates.  The same step over pairs that
follow one another counts windows of four words.  Spark deals the windows by
their first two words and adds them up for every length of phrase at once: a
phrase occurs as often as the windows that start with it.

Only words that are too rare for any frequent phrase are left out of windows, so
nothing is lost.  Chunks send one row per different window and get nothing back;
the rows grow with the texts, whatever number of phrases is frequent.

A-Z are lower-cased.  Sentence marks and line breaks end a phrase, spaces and
tabs separate words.  Rows without a language belong to ``und``; null and empty
texts have no words.  Long texts are worked through in blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.llm.blocks import blocks
from tickmetrics.llm.bounds import broadcast_if_small
from tickmetrics.session import stage, stage_for_now

LEAST = 30  # occurrences of a phrase worth scoring
LONGEST = 4
COVERED_PERCENT = 80  # a phrase that a longer one accounts for to this share is dropped
SCALE = 2_000_000  # scores lie between 0 and half of this
CHUNK_WORDS = 3_000_000  # the fewer chunks, the fewer repeated phrases are exchanged, but the more memory each takes
TILE = 1 << 10  # ids per side of a tile
DENSE_PAIRS = 1 << 16  # pairs from which a tile is counted by direct addressing

_ENDS = re.compile(r"[.,;:!?\n-\r]")
_BREAK = b"\n"
_READ = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 9
)
_WORDS = "chunk long, places binary, place long, lang string, word string, n long"
_HALF = 32  # bits of a word in a pair; 0 stands for no word


def _pack(places: np.ndarray) -> bytes:
    """Compresses places (-1 where there is none) of a chunk."""
    return len(places).to_bytes(8, "little") + pa.compress(places.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd", asbytes=True), "<i4")


def _rows_of(schema: pa.Schema, chunk: int, places: np.ndarray, counted: dict) -> Iterator[pa.RecordBatch]:
    """A chunk's sequence as one row, then a row for each of its different phrases."""
    yield pa.RecordBatch.from_pylist([{"chunk": chunk, "places": _pack(places)}], schema)
    for at in range(0, len(counted["n"]), 50_000):
        part = {name: column[at : at + 50_000] for name, column in counted.items()}
        n = len(part["n"])
        keys = {"chunk": np.full(n, chunk), "places": pa.nulls(n, pa.binary()), "place": np.arange(at, at + n)}
        yield pa.RecordBatch.from_pydict(keys | part, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def count_words(documents: DataFrame) -> DataFrame:
    """Chunks of texts as places in their own lists of different words, and those lists with counts."""
    schema = _schema(_WORDS)

    def rows(chunk: int, known: dict, parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places = np.concatenate(parts)
        names = [(at, lang, word.decode()) for lang, words in known.items() for word, at in words.items() if at >= 0]
        at, lang, word = zip(*sorted(names)) if names else ((), (), ())
        counts = np.bincount(places[places >= 0], minlength=len(at))
        return _rows_of(schema, chunk, places, {"lang": lang, "word": word, "n": counts})

    def new() -> tuple[dict, list[np.ndarray]]:
        numbers = count()
        return defaultdict(lambda: defaultdict(numbers.__next__, {_BREAK: -1})), []

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = TaskContext.get().partitionId() << 32, 0
        known, parts = new()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for block in blocks(text or "", _ENDS):
                    read = block.encode().translate(_READ).replace(_BREAK, b" \n ").split(b" ")
                    read = [_BREAK, *filter(None, read)]
                    parts.append(np.fromiter(map(known[lang].__getitem__, read), np.int32, len(read)))
                    size += len(read)
                    if size >= CHUNK_WORDS:
                        yield from rows(chunk, known, parts)
                        chunk, size = chunk + 1, 0
                        known, parts = new()
        if parts:
            yield from rows(chunk, known, parts)

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(counted, _WORDS)


def count_pairs(code: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of ids and how often each occurs, sorted.

    ``code`` is ``left * n_ids + right``, frequent ids being the smaller ones.
    """
    side = -(-n_ids // TILE)
    tile = (code // n_ids // TILE * side + code % n_ids // TILE).astype(np.int32 if side < 1 << 15 else np.int64)
    found, sizes = [], np.unique(tile, return_counts=True)
    for dense in sizes[0][sizes[1] >= DENSE_PAIRS]:
        top, left = dense // side * TILE, dense % side * TILE
        within = tile == dense
        cells = np.bincount((code[within] // n_ids - top) * TILE + code[within] % n_ids - left)
        used = np.flatnonzero(cells)
        found.append(((top + used // TILE) * n_ids + left + used % TILE, cells[used]))
        code, tile = code[~within], tile[~within]
    found.append(np.unique(code, return_counts=True))
    pairs, n = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(pairs)
    return pairs[order], n[order]


def _windows(places: np.ndarray, at: np.ndarray, ids: np.ndarray, longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A chunk's different windows of at least ``longest`` words, as columns of pairs, and their counts.

    A window ends early, with zeros, where a word has no id.
    """
    order = np.argsort(ids)
    rank = np.zeros(int(max(places.max(initial=-1), at.max(initial=-1))) + 2, np.int32)
    rank[at[order]] = np.arange(1, len(at) + 1)  # small numbers in the order of the ids; the last place stays 0
    seen = np.concatenate([rank[places], np.zeros(longest + 2, np.int32)])
    word = np.concatenate([[0], ids[order] + 1])
    starts = np.flatnonzero(seen)
    code = seen[starts].astype(np.int64) * len(word) + seen[starts + 1]
    pairs, n = count_pairs(code, len(word))
    pair = np.zeros(len(seen), np.int32)
    pair[starts] = np.searchsorted(pairs, code) + 1
    named = np.concatenate([[0], word[pairs // len(word)] << _HALF | word[pairs % len(word)]])
    columns, n = [named], np.concatenate([[0], n])
    starts = starts[seen[starts + 1] > 0]
    window, whole = pair[starts], np.ones(len(starts), bool)
    for step in range(2, longest, 2):
        code = window.astype(np.int64) * len(named) + np.where(whole, pair[starts + step], 0)
        windows, n = count_pairs(code, len(named))
        columns = [*(column[windows // len(named)] for column in columns), named[windows % len(named)]]
        if step + 2 < longest:
            window = np.searchsorted(windows, code)
            whole &= (seen[starts + step] > 0) & (seen[starts + step + 1] > 0)
    used = columns[0] & ((1 << _HALF) - 1) > 0
    return [column[used] for column in columns], n[used]


def count_windows(chunks: DataFrame, longest: int) -> DataFrame:
    """From ``chunk, places, ids`` (the places' ids, where they have one) to the
    different windows of each chunk: ``pair0, pair1, ..., n``."""
    names = [f"pair{k}" for k in range((longest + 1) // 2)] + ["n"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                given = batch["ids"][i].values
                at, ids = (given.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                columns, n = _windows(_unpack(batch["places"][i].as_py()), at, ids, longest)
                for k in range(0, len(n), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c[k : k + 50_000]) for c in (*columns, n)], names)

    return chunks.select("places", "ids").mapInArrow(counted, ", ".join(f"{name} long" for name in names))


def add_up(windows: DataFrame, least: int, longest: int) -> DataFrame:
    """``id, a``: the phrases of 2 to ``longest`` words that occur ``least`` times.

    ``id`` lists the words' ids.  All lengths are counted from one shuffle; the
    zeros of windows that end early are part of some ``id``.
    """
    dealt, found = windows.withColumnRenamed("n", "a").repartition("pair0"), []
    for length in range(longest, 1, -1):
        *whole, last = [F.col(f"pair{k}") for k in range((length + 1) // 2)]
        if length % 2:
            last = F.shiftleft(F.shiftright(last, _HALF), _HALF).alias(f"pair{length // 2}")
        counted = (counted if length == 2 < longest else dealt).groupBy(*whole, last).agg(F.sum("a").alias("a"))
        words = [half for k in range((length + 1) // 2) for half in (F.shiftright(f"pair{k}", _HALF), F.col(f"pair{k}").bitwiseAND((1 << _HALF) - 1))]
        found.append(counted.where(F.col("a") >= least).select(F.array(*words[:length]).alias("id"), "a"))
    return reduce(DataFrame.unionByName, found)


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``id``, their number (from 0) in the given order.

    Sorted in ranges; only the ranges' sizes, one row per partition, meet in one place.
    """
    ordered = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "ranked",
    )
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))
    at = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return ordered.join(F.broadcast(starts), part == F.col("_part")).select(*rows.columns, at.alias("id"))


def _with_ids(counted: DataFrame, frequent: DataFrame) -> DataFrame:
    """``chunk, places, ids``: every chunk with the ids of its frequent words."""
    words = counted.where("places IS NULL").select("chunk", "place", "lang", "word")
    known = words.join(broadcast_if_small(frequent.select("lang", "word", "id")), ["lang", "word"])
    ids = known.groupBy("chunk").agg(F.collect_list(F.struct("place", "id")).alias("ids"))
    return counted.where("places IS NOT NULL").select("chunk", "places").join(ids, "chunk")


def frequent_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, list[DataFrame]]:
    """``lang, n`` (all words of a language), and per length the phrases that occur ``least`` times:
    ``id, lang, phrase, last, a, heads, tails`` and, beyond one word, ``left, right``.

    ``a`` counts occurrences; ``heads`` and ``tails`` count the parts before
    and after each cut of the phrase; ``id`` lists its words' ids, ``left`` and
    ``right`` those less the last and the first word.
    """
    counted, remove = stage_for_now(count_words(documents), "collocation-words")
    words = counted.where("places IS NULL")
    sizes = stage(words.groupBy("lang").agg(F.sum("n").alias("n")), "collocation-sizes")
    frequent = words.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    frequent = ranked(frequent, F.desc("a"), F.col("lang"), F.col("word"))
    windows = count_windows(_with_ids(counted, frequent), longest)
    phrases, remove_counts = stage_for_now(add_up(windows, least, longest), "collocation-counts")
    remove()
    none = F.array().cast("array<long>")
    word = F.col("word")
    levels = [frequent.select(F.array(F.col("id") + 1).alias("id"), "lang", word.alias("phrase"), word.alias("last"), "a", none.alias("heads"), none.alias("tails"))]
    for length in range(2, longest + 1):
        found = phrases.where((F.size("id") == length) & ~F.array_contains("id", F.lit(0).cast("long")))
        parts = [F.slice("id", k, length - 1).alias(name) for k, name in ((1, "left"), (2, "right"))]
        part = levels[-1]
        left = part.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), F.concat("heads", F.array("a")).alias("heads"))
        right = part.select(F.col("id").alias("right"), "last", F.concat(F.array("a"), "tails").alias("tails"))
        phrase = F.concat_ws(" ", "start", "last").alias("phrase")
        named = found.select("id", "a", *parts).join(left, "left").join(right, "right")
        levels.append(stage(named.select("id", "lang", phrase, "last", "a", "heads", "tails", "left", "right"), "collocation-phrases"))
    remove_counts()
    return sizes, levels


def _share(a: Column, whole: Column, scale: int) -> Column:
    """``floor(scale * a / whole)`` in whole numbers, in two steps so that no product leaves 64 bits
    for texts of up to 10^15 words.  ``scale`` is a multiple of 1000."""
    first = a * 1000
    rest = (first % whole) * (scale // 1000)
    return F.call_function("div", first, whole) * (scale // 1000) + F.call_function("div", rest, whole)


def score_phrases(levels: list[DataFrame]) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer phrase accounts for.

    A phrase is cut where its parts make it least surprising: ``l`` and ``r``
    count these parts, and ``score`` is ``SCALE * a / (l + r)``, rounded down.
    A longer phrase is never more frequent than those one word shorter within
    it, so it is enough to look at phrases with one word more.
    """
    found = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
            level = level.join(around, "id", "left").where(
                F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * COVERED_PERCENT)
            )
        cuts = F.transform(
            F.arrays_zip("heads", "tails"),
            lambda cut, k: F.struct(
                _share(F.col("a"), cut["heads"] + cut["tails"], SCALE).alias("score"), k.alias("k"), cut["heads"].alias("l"), cut["tails"].alias("r")
            ),
        )
        scored = level.withColumn("cut", F.array_min(cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        found = scored if found is None else found.unionByName(scored)
    return found


def collocations(documents: DataFrame, top: int, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Each language's first ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``documents`` has ``lang, text``; other columns are ignored.  Ties go to
    the more frequent phrase, then to the alphabet.
    """
    sizes, levels = frequent_phrases(documents, least, longest)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(levels).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(broadcast_if_small(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

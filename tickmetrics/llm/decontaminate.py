"""Benchmark decontamination: test-set word windows found in training texts.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words (an
item with fewer words is one window).  The windows' hashes are broadcast, and
every window of every document is looked up among them; a hit is verified
word by word.  All of it runs as DataFrame operations.

Words are runs of ASCII letters and digits and of any non-ASCII characters,
with A-Z in lower case.  Null and empty texts have no words and no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.operators.universe import bounded_broadcast

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """The words of ``text``, in order; an empty array for a null."""
    given = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    ascii_only = F.octet_length(given) == F.length(given)
    # lower() also maps letters beyond ASCII, so it serves only texts without any
    lowered = F.when(ascii_only, F.lower(given)).otherwise(F.translate(given, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, window`` (array of words) of every benchmark item with words."""
    items = benchmark.select("item_id", words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    return items.select("item_id", "w", F.explode(starts).alias("at")).select(
        "item_id", F.slice("w", F.col("at"), window).alias("window")
    )


def _key(text: str) -> list[Column]:
    """Names a document by id and text, so that repeated ids stay apart and repeated rows agree."""
    return [F.col("doc_id"), F.xxhash64(text).alias("text_hash")]


def contaminated_spans(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text_hash, hit, items``: per document with hits, the positions
    (from 1) of all words in benchmark windows and the items they come from."""
    known = benchmark_windows(benchmark, window).groupBy("window").agg(F.collect_set("item_id").alias("items"))
    known = known.withColumn("hash", F.xxhash64("window"))
    # at most `window` different lengths; almost always just the one
    lengths = sorted(r[0] for r in known.select(F.size("window")).distinct().collect())
    found = None
    for n in lengths:
        places = (
            documents.select(*_key("text"), words("text").alias("w"))
            .where(F.size("w") >= n)
            .select("doc_id", "text_hash", "w", F.explode(F.sequence(F.lit(1), F.size("w") - (n - 1))).alias("at"))
            .withColumn("hash", F.xxhash64(F.slice("w", F.col("at"), n)))
        )
        hits = (
            places.join(bounded_broadcast(known.where(F.size("window") == n)), "hash")
            .where(F.slice("w", F.col("at"), n) == F.col("window"))
            .select("doc_id", "text_hash", "at", (F.col("at") + (n - 1)).alias("to"), "items")
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        empty = documents.select(*_key("text")).where(F.lit(False))
        return empty.select("*", F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"))
    return found.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", "to")))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items"),
    )


def _with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    spans = spans.withColumnsRenamed({"doc_id": "_hit_id_", "text_hash": "_hit_hash_"})
    same = documents["doc_id"].eqNullSafe(spans["_hit_id_"]) & (F.xxhash64(documents["text"]) == spans["_hit_hash_"])
    return documents.join(spans, same, how)


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``documents``.

    ``items`` holds the ids of the items found, sorted as strings; items
    without an id still mark words.
    """
    spans = contaminated_spans(documents, benchmark, window).withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_hash"})
    counted = documents.select(*_key("text"), F.size(words("text")).cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(spans["hit_id"]) & (counted["text_hash"] == spans["hit_hash"])
    return counted.join(spans, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents``, all columns, whose texts hold no benchmark window."""
    return _with_spans(documents, contaminated_spans(documents, benchmark, window), "left_anti")


def cut_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with the words of benchmark windows cut out of their texts.

    What stands between words stays, as do texts without hits.
    """
    spans = contaminated_spans(documents, benchmark, window).select("doc_id", "text_hash", F.col("hit").alias("_hit_"))
    joined = _with_spans(documents, spans, "left")
    parts = joined.withColumns({"_words_": F.array_remove(F.split("text", SEPARATORS), ""), "_gaps_": F.split("text", WORD)})
    word = lambda i: F.when(F.array_contains("_hit_", i), "").otherwise(F.get("_words_", i - 1))
    rest = F.transform(F.sequence(F.lit(1), F.size("_words_")), lambda i: F.concat(word(i), F.get("_gaps_", i)))
    cut = F.concat(F.get("_gaps_", F.lit(0)), F.array_join(rest, ""))
    text = F.when(F.col("_hit_").isNull(), F.col("text")).otherwise(cut)
    return parts.withColumn("text", text).select(*documents.columns)

"""Near-duplicate groups by SimHash and pigeonhole blocks.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
that differ in at most ``max_distance`` bits, cut into ``max_distance + 2``
blocks, agree on at least two of them: fingerprints are joined on every pair
of blocks and the pairs found are verified by their Hamming distance.

Equal fingerprints are one node, so exact copies make no pairs.  Many
different fingerprints that meet in one block pair (a large group of near
copies) aren't compared pair by pair either: each is listed under the values
within one bit, and two fingerprints at a distance of two meet under one of
those.  That finds the same groups with links that grow in proportion.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.llm.components import connected_components
from tickmetrics.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CROWDED = 64  # fingerprints in one block pair beyond which they aren't compared pair by pair
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of one text: a bit is set if over half the shingle hashes have it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # bounded memory for very long texts
        part = np.array(hashes[i : i + 65_536], dtype="<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (counts * 2 > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` as a column; its 64 bits are held in a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def as_hex(value: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _signed(bits: int) -> int:
    """The signed long that holds the same 64 bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def _near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: links among distinct fingerprints ``fp`` whose components are
    those of all pairs within ``max_distance``."""
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    mask = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    keys = F.array(
        *[
            F.struct(F.lit(k).alias("pair"), F.col("fp").bitwiseAND(F.lit(_signed(mask[i] | mask[j]))).alias("bits"))
            for k, (i, j) in enumerate(combinations(range(blocks), 2))
        ]
    )
    keyed = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.pair", "key.bits")
    sizes = keyed.groupBy("pair", "bits").count().where("count > 1")
    shared = stage(keyed.join(sizes, ["pair", "bits"]), "simhash-blocks")

    calm = shared.where(F.col("count") <= CROWDED)
    left, right = calm.select("pair", "bits", F.col("fp").alias("a")), calm.select("pair", "bits", F.col("fp").alias("b"))
    pairs = (
        left.join(right, ["pair", "bits"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )
    flips = F.array(*[F.lit(_signed(bit)) for bit in [0] + [1 << i for i in range(64)]])
    crowd = shared.where(F.col("count") > CROWDED).select("fp").distinct()
    around = crowd.select("fp", F.explode(flips).alias("flip"))
    # at most 65 fingerprints are within one bit of a value, so these lists stay short
    near = around.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("at")).agg(F.collect_list("fp").alias("near"))
    if max_distance == 1:  # then the value between them must be a fingerprint itself
        near = near.join(crowd, F.col("at") == F.col("fp"), "left_semi")
        links = near.select(F.col("at").alias("a"), F.explode("near").alias("b"))
    else:
        links = near.where(F.size("near") > 1).select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
    return pairs.unionByName(links.where("a != b")).distinct()


def near_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fp, group, component_id`` for each distinct fingerprint of ``doc_id, fp``.

    Fingerprints within ``max_distance`` (0 to 2) bits are linked; ``group``
    names what links lead to, and ``component_id`` is its smallest doc_id,
    null only where no document of the group has an id.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    first = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    grouped = first.withColumn("group", F.col("fp"))
    if max_distance:
        roots = connected_components(_near_links(first.select("fp"), max_distance))
        grouped = grouped.join(roots, F.col("group") == F.col("node"), "left").select(
            "fp", "first_id", F.coalesce("root", "group").alias("group")
        )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return grouped.join(smallest, "group").select("fp", "group", "component_id")


def near_duplicates(documents: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Only doc_id and text are read; repeated rows give repeated results.
    """
    prints = stage(documents.select("doc_id", simhash("text").alias("fp")), "simhash")
    groups = near_groups(prints, max_distance)
    return prints.join(groups, "fp").select("doc_id", as_hex("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-duplicate group, with all columns of ``documents``.

    The row with the smallest doc_id stays; rows without an id yield to those
    with one, and of repeated rows one stays.
    """
    fp = "_fingerprint_"
    rows = stage(documents.withColumn(fp, simhash("text")), "simhash-rows")
    ids = rows.select("doc_id", F.col(fp).alias("fp"))
    best = (
        ids.distinct()
        .join(near_groups(ids, max_distance), "fp")
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group")
        .agg(F.min(F.struct("doc_id", "fp")).alias("kept"))
        .select(F.col("kept.doc_id").alias("_kept_id_"), F.col("kept.fp").alias("_kept_fp_"))
    )
    same = rows["doc_id"].eqNullSafe(best["_kept_id_"]) & (rows[fp] == best["_kept_fp_"])
    return rows.join(best, same, "left_semi").dropDuplicates(["doc_id", fp]).drop(fp)

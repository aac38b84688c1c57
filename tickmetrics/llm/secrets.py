"""Secrets in texts, found through a ledger of contents that grows with every scan.

A text is addressed by its SHA-256, so a version that several documents hold, or
that returns later, is one content.  The ledger, a folder of three tables, keeps

* ``versions``: every document with every content it has ever had,
* ``findings``: the places of secrets in a content, by kind and version of the rule,
* ``scans``: which contents have been searched by which version of which rule.

A scan searches only pairs of content and rule version that ``scans`` lacks, and
joins what is known back to all documents.  Findings are written before the scans
that they belong to: a run that fails in between is repeated, and findings
written twice count once.  All of it runs as DataFrame operations.

Places are counted in characters (code points) from 0, the end excluded.  Null
and empty texts are one empty content without findings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmetrics.llm.bounds import broadcast_if_small, is_small
from tickmetrics.session import stage
from tickmetrics.sources.files import path_exists


class Rule(NamedTuple):
    """A kind of secret: every match of ``pattern`` whose ``group`` has ``least`` characters.

    A match that is too short still uses up its text.  A changed rule needs a
    new ``version``; all contents are then searched by it again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)

_TABLES = {
    "versions": "doc_id {}, content binary",
    "findings": "content binary, kind string, version int, start long, end long",
    "scans": "content binary, kind string, version int",
}


def address(text: Column | str) -> Column:
    """The content address of a text."""
    return F.unhex(F.sha2(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")).cast("binary"), 256))


def read_ledger(spark: SparkSession, ledger: str, table: str, id_type: str = "long") -> DataFrame:
    """A table of the ledger; empty before the first scan."""
    schema = _TABLES[table].format(id_type)
    path = f"{ledger}/{table}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _matches(rule: Rule) -> Column:
    """Every match in ``text`` as ``gap`` (characters since the one before), ``size`` and
    whether it is long ``enough``; the text after the last one has no size."""
    pattern = F.lit(rule.pattern)
    long_enough = lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least
    parts = F.zip_with(
        F.split("text", rule.pattern, -1),
        F.regexp_extract_all("text", pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("size"), long_enough(match).alias("enough")
        ),
    )
    return F.when(F.array_contains("kinds", rule.kind) & F.regexp_like("text", pattern), parts)


def find(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``content, kind, version, start, end`` of the secrets in ``contents``
    (content, text, kinds), each searched by the rules of the given ``kinds``."""
    by_rule = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _matches(r).alias("found")) for r in rules))
    found = contents.select("content", F.inline(by_rule)).where("found IS NOT NULL")
    rows = found.select("content", "kind", "version", F.posexplode("found").alias("at", "match")).where("match.size IS NOT NULL")
    before = Window.partitionBy("content", "kind").orderBy("at")  # the matches of one text
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(before)
    placed = rows.select("*", (end - F.col("match.size")).alias("start"), end.alias("end"))
    return placed.where("match.enough").select("content", "kind", "version", "start", "end")


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Brings ``ledger`` up to date with ``documents`` (doc_id, text) and returns
    ``doc_id, content`` of every row.  Other columns are ignored."""
    spark, id_type = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), address("text").alias("content"))
    versions = stage(texts.select("doc_id", "content"), "secret-versions")
    versions.subtract(read_ledger(spark, ledger, "versions", id_type)).write.mode("append").parquet(f"{ledger}/versions")

    current = F.concat_ws(",", *(F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), r.kind) for r in rules))
    done = read_ledger(spark, ledger, "scans").select("content", current.alias("kind")).where("kind != ''")
    done = done.groupBy("content").agg(F.collect_set("kind").alias("done"))
    kinds = F.array_except(F.array(*(F.lit(r.kind) for r in rules)), F.coalesce("done", F.array().cast("array<string>")))
    unseen = versions.select("content").distinct().join(done, "content", "left").select("content", kinds.alias("kinds"))
    unseen = stage(unseen.where(F.size("kinds") > 0), "secret-unseen")

    if is_small(unseen):  # leaves known texts where they are
        texts = texts.join(F.broadcast(unseen.select("content")), "content", "left_semi")
    contents = texts.groupBy("content").agg(F.first("text").alias("text")).join(unseen, "content")
    find(contents, rules).write.mode("append").parquet(f"{ledger}/findings")
    versions_of = F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))
    scanned = unseen.select("content", F.explode("kinds").alias("kind"))
    scanned.select("*", versions_of[F.col("kind")].alias("version")).write.mode("append").parquet(f"{ledger}/scans")
    return versions


def with_secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (content and any other columns) with ``secrets``: an array of
    ``start, rule, end, kind`` by start, ``rule`` being the rule's place in ``rules``.

    For every version of a document there ever was, pass the ledger's own ``versions``.
    """
    found = read_ledger(versions.sparkSession, ledger, "findings").distinct()
    rule = F.coalesce(*(F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), i) for i, r in enumerate(rules)))
    secrets = F.struct("start", "rule", "end", "kind")
    known = found.withColumn("rule", rule).where("rule IS NOT NULL").groupBy("content").agg(F.array_sort(F.collect_list(secrets)).alias("secrets"))
    joined = versions.join(broadcast_if_small(known), "content", "left")
    none = F.array().cast(known.schema["secrets"].dataType)
    return joined.select(*versions.columns, F.coalesce("secrets", none).alias("secrets"))

"""The corpus operators applied to a folder of landed tables.

Every function takes ``(spark, tables_dir)`` and works on whole tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm import (
    backoff,
    collocations,
    decontaminate,
    fingerprints,
    language,
    mixing,
    recompress,
    secrets,
    simhash,
    tokens,
    toxicity,
    warc,
)
from tickmetrics.session import new_run_dir
from tickmetrics.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
BASIC_SECRETS = ("assign", "access", "hex")
MIX_POWER = 0.9  # natural shares are raised to this power to give the target shares


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id as text; null without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; fold 0 of 5 is never learned from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    learned = read_table(spark, tables_dir, "labels").where(_fold(5) != 0)
    model = toxicity.fit_on_labels(documents, learned)
    scored = documents.select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(True)).alias("held_out"),
        toxicity.toxicity_score(model, "text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` less those that a model of the labelled ones finds toxic."""
    model = toxicity.fit_on_labels(documents, labels)
    return documents.where(toxicity.toxicity_score(model, documents["text"]) < 0.5)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that occur in benchmark windows, and the items' ids as a digest."""
    report = decontaminate.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def write_and_describe(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes ``documents`` as a token table and describes each from its files.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "tokens")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens.write_tokens(documents, path, vocabulary, END_ID, by_word=True)
    return tokens.with_checksums(tokens.read_tokens(spark, path))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids in a written token table."""
    return write_and_describe(read_table(spark, tables_dir, "documents"))


def topic(text: Column | str) -> Column:
    """A coarse topic by the marks a text carries: legal, contact, figures or prose."""
    given = F.col(text) if isinstance(text, str) else text
    return (
        F.when(given.rlike("(?i)licen[sc]e|copyright"), "legal")
        .when(given.rlike(r"[\w.]@\w"), "contact")
        .when(given.rlike(r"\d{4}"), "figures")
        .otherwise("prose")
    )


def mixed_documents(documents: DataFrame, power: float = MIX_POWER) -> DataFrame:
    """``documents`` with ``_probability_`` and ``_drawn_`` after raking words by
    source, language and topic to their tempered shares."""
    by = {"source": documents["source"], "lang": documents["lang"], "topic": topic(documents["text"])}
    cells = mixing.cells_of(documents, by, mixing.n_tokens("text"))
    fitted = mixing.fit_tempered(cells, by, power)
    rows = mixing.with_probability(documents, by, fitted, "_probability_")
    return rows.withColumn("_drawn_", mixing.drawn("_probability_", "doc_id", "text"))


def drawn_documents(documents: DataFrame) -> DataFrame:
    """Those of ``documents`` that make up the mix."""
    return mixed_documents(documents).where("_drawn_").select(*documents.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the mix: its probability to be kept and whether it was."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixed_documents(documents).select(
        "doc_id",
        "source",
        "lang",
        topic("text").alias("topic"),
        mixing.n_tokens("text").alias("n_tokens"),
        F.col("_probability_").alias("probability"),
        F.col("_drawn_").alias("selected"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language by its text; fold 2 of 4 is never learned from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_on_documents(documents.where(_fold(4) != 2))
    found = documents.select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(True)).alias("held_out"),
        language.identify(model, "text").alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and describes each record from them."""
    folder = new_run_dir(spark, "warc")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(archives, folder)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words less the passages that earlier documents hold."""
    cut = recompress.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual every document's wording is within the corpus."""
    return backoff.score_documents(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), top=2_000)


def secret_findings(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Every document's secrets: how many of the basic kinds, and the places of all.

    ``ledger`` is the folder that scans share; a new one searches everything.
    """
    ledger = ledger or new_run_dir(spark, "secret-ledger")
    versions = secrets.scan(read_table(spark, tables_dir, "documents"), ledger)
    found = secrets.with_secrets(versions, ledger)
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    basic = F.filter("secrets", lambda s: s["kind"].isin(*BASIC_SECRETS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASIC_SECRETS]
    digest = F.sha2(F.array_join(F.transform(basic, place), ",").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), F.array_join(F.transform("secrets", place), ",").alias("spans"))

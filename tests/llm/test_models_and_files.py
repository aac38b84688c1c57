"""Operators that learn or write: held-out accuracy and exact round trips."""

from __future__ import annotations

import hashlib
import io
import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickmetrics.llm import fingerprints, language, mixing, queries, tokens, toxicity, warc


def test_toxicity_on_texts_not_learned_from():
    # invented words stand for toxic vocabulary
    rng, bad = random.Random(1), ["grumblefoe", "snarkwit", "vilemuck", "dregling"]
    make = lambda toxic: " ".join(rng.choice(bad) if toxic and i % 9 == 4 else f"w{rng.randrange(900)}" for i in range(60))
    labels = [i % 5 == 0 for i in range(500)]
    rows = [make(t) for t in labels]
    model = toxicity.fit(rows[:400], [int(t) for t in labels[:400]])
    scores = model.score(rows[400:] + [None, "", "?!"])
    assert np.mean((scores[:100] >= 0.5) == labels[400:]) >= 0.97
    assert (scores[100:] < 0.5).all()
    assert toxicity.fit(["a", None], [0, 0]).score(["x"])[0] < 0.5
    assert 0 <= toxicity.fit([], []).score([None])[0] <= 1


def test_toxicity_from_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(odd_documents, labels)
    scores = odd_documents.select(toxicity.toxicity_score(model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    toxicity.fit_on_labels(no_documents, labels)


def test_language_on_texts_not_learned_from(documents, no_documents):
    rng = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["ño", "lla", "que", "dad"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(25))
    names = [lang for lang in parts for _ in range(40)]
    model = language.fit([make(n) for n in names], names)
    found = model.predict([make(n) for n in names] + [None, "", "12 !?", "жжж щщщ ъъъ эээ юю"])
    assert found["lang"][:120].tolist() == names and found["accepted"][:120].mean() > 0.95
    assert found["lang"][120:123].tolist() == ["und"] * 3 and not found["accepted"][120:].any()
    alone = model.predict([make("aa")] * 2)
    assert alone["score"].nunique() == 1
    assert language.fit_on_documents(no_documents).predict(["x"])["lang"][0] == "und"
    model = language.fit_on_documents(documents)
    assert documents.select(language.identify(model, "text").alias("f")).where("f.lang = 'und'").count() == 4


def test_chances_of_seen_characters_sum_to_less_than_one():
    model = language.fit(["abc abd abe", "xyz"], ["a", "b"])
    keys, logs = model.grams[0]
    assert (np.exp(logs).sum(0) <= 1 + 1e-6).all() and len(keys) == len(logs)


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_table_round_trip(spark, documents, texts, scratch_dir, encoding):
    from tokenizers import Tokenizer

    path, vocabulary = f"{scratch_dir}/{encoding}", os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokens.write_tokens(documents, path, vocabulary, 1, by_word=encoding == "delta", encoding=encoding)
    tokenizer, start, expected = Tokenizer.from_file(vocabulary), 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    found = tokens.with_checksums(tokens.read_tokens(spark, path)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected
    lengths = tokens.read_tokens(spark, path, with_ids=False)
    assert lengths.columns == ["doc_id", "start", "n_tokens"]


def test_token_table_of_odd_rows(spark, odd_documents, no_documents, scratch_dir):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    tokens.write_tokens(odd_documents, f"{scratch_dir}/odd", vocabulary, 1, by_word=True)
    assert tokens.read_tokens(spark, f"{scratch_dir}/odd").count() == odd_documents.count()
    tokens.write_tokens(no_documents, f"{scratch_dir}/none", vocabulary, 1)
    assert tokens.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_ids_by_word_equal_those_of_whole_texts():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    texts = [  # made up to hold what normalising and splitting treat specially
        "Don't we'LL e.g., x.'s ... (A.B.C) 12ab a1! x-ray _a_ a_",
        "ÉTÉ é. É! ÷ Ãa naïve Größe ß ẞ ÿ Œuf µm ª º ÞÐ",
        "a\u0301. a.\u0338 =\u0338 \x85a\xa0b \x1c c \u2003d İstanbul ΣΑΣ",
        "a <|ENDOFTEXT|> b x<|endoftext|>! Y.Z",
        "", None, " \n", "漢字かな 한국어 🙂.",
    ]
    assert tokens.encode(texts, vocabulary, by_word=True) == tokens.encode(texts, vocabulary, by_word=False)


def test_fingerprints_beside_the_next_document(documents, texts, odd_documents, no_documents):
    found = {r.doc_id: r for r in fingerprints.compare_with_next(documents).collect()}
    order = sorted(texts, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        own, following = texts[i] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert found[20].fingerprint == found[21].fingerprint and found[21].near_next == 1
    assert found[33].near_edited == pytest.approx(2 / 3, abs=0.1) and found[33].near_next == 0
    assert fingerprints.compare_with_next(odd_documents).count() == odd_documents.count()
    assert fingerprints.compare_with_next(no_documents).count() == 0


def test_containment_of_a_part_and_of_a_union(texts):
    whole, part, other = (fingerprints.sketch(t) for t in (texts[33], texts[33][:20_000], texts[20]))
    assert fingerprints.containment(part, whole) > 0.95
    assert fingerprints.containment(whole, part) == pytest.approx(20_000 / len(texts[33]), abs=0.1)
    assert fingerprints.containment(other, fingerprints.merged(whole, other)) == 1
    assert (fingerprints.from_text(fingerprints.to_text(whole)) == whole).all()


def test_short_texts_in_a_long_one(texts):
    whole = fingerprints.sketch(texts[33])
    parts = [fingerprints.sketch(texts[33][at : at + 100]) for at in range(0, 50_000, 250)]
    assert all(fingerprints.containment(part, whole) == 1 for part in parts)


PAGES = "page_id long, url string, html string, digest string"


def test_archives_round_trip(spark, scratch_dir):
    big = "".join(random.Random(3).choices("abcdefgh<>\r\n", k=300_000))
    rows = [(5, "http://a/ü b\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (4, "u", ""), (7, "u", big), (7, "u", big)]
    rows += [(None, "u", "alone"), (8, "u", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "d") for r in rows], PAGES).repartition(3)
    archives = warc.write_archives(pages, scratch_dir)
    found = warc.read_archives(archives, scratch_dir, with_payload=True).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    by = {r.page_id: r for r in found}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (by[page_id].payload_bytes, by[page_id].payload_digest) == (len(data), warc.digest(data))
        assert by[page_id].record_type == "revisit" or by[page_id].payload == data
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {5: 2, 9: 4}
    none = warc.write_archives(pages.where("false"), scratch_dir)
    assert warc.read_archives(none, scratch_dir).count() == 0


def test_damaged_records_are_told():
    good = warc.record(1, "u", b"payload", 1, "2026-01-01T00:00:00Z")
    assert warc.parse(next(warc.members(io.BytesIO(good))))["verified"]
    changed = zlib.decompress(good, 31).replace(b"payload", b"damaged")
    assert not warc.parse(changed)["verified"]
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(good + good[:-9])))


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("aaaabc") if i % 50 else None, rng.choice("xxy"), rng.randrange(1, 9)) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size int")
    by = {"source": docs["source"], "lang": docs["lang"]}
    cells = mixing.cells_of(docs, by, F.col("size"))
    targets = {c: mixing.tempered_targets(cells, c, 0.5) for c in by}
    mixed = mixing.with_probability(docs, by, mixing.fit_weights(cells, targets)).collect()
    assert len(mixed) == len(rows) and max(r.probability for r in mixed) == pytest.approx(1)
    for column, target in targets.items():
        goal = {r[column]: r["share"] for r in target.collect()}
        kept = {v: sum(r["size"] * r.probability for r in mixed if r[column] == v) for v in goal}
        for v in goal:
            assert kept[v] / sum(kept.values()) == pytest.approx(goal[v] / sum(goal.values()), abs=1e-4)


def test_a_stray_source_does_not_thin_the_mix(spark):
    rows = [(f"s{i}", lang, 10_000_000 if i else 100_000_000) for i in range(20) for lang in "xy"]

    def kept(rows):
        docs = spark.createDataFrame(rows, "source string, lang string, size long")
        by = {"source": docs["source"], "lang": docs["lang"]}
        cells = mixing.cells_of(docs, by, F.col("size"))
        mixed = mixing.with_probability(docs, by, mixing.fit_tempered(cells, by, 0.9)).collect()
        assert len(mixed) == len(rows)
        return sum(r["size"] * r.probability for r in mixed) / sum(r["size"] for r in mixed)

    assert kept([*rows, ("stray", "x", 50)]) == pytest.approx(kept(rows), rel=0.02)


def test_drawn_documents_meet_the_target_shares(spark):
    # Made-up documents of three words: one source has 70 %, thirty others have 1 % each.
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'one two three' AS text", "'en' AS lang", "if(id % 100 < 70, 'large', concat('s', id % 100)) AS source"
    )
    target = 0.7**queries.MIX_POWER / (0.7**queries.MIX_POWER + 30 * 0.01**queries.MIX_POWER)
    drawn = queries.drawn_documents(docs)
    assert drawn.where("source = 'large'").count() / drawn.count() == pytest.approx(target, abs=0.01)


def test_mix_keeps_columns_and_odd_rows(odd_documents, no_documents):
    drawn = queries.drawn_documents(odd_documents)
    assert drawn.columns == odd_documents.columns and 0 < drawn.count() <= odd_documents.count()
    assert queries.drawn_documents(no_documents).count() == 0


def test_words_encoded_apart_equal_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    given = ["don't it's ('s) 'start x's,'t A'B \u00df \u0130 K a\u0301b \u00c9, foo_bar x2y -- a...b", "", None, "Plain, plain... PLAIN!? (x)"]
    assert tokens.encode(given * 2, path, True) == tokens.encode(given * 2, path, False)


def test_a_language_of_few_long_texts_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_CHARS", 20_000)
    rng = random.Random(7)
    say = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(n))
    rows = [(say("abcdefg", 30), "a") for _ in range(200)] + [(say("uvwxyz", 60_000), "z") for _ in range(2)]
    rows += [(say("mnopqrs", 40), "m")] * 300
    model = language.fit_on_documents(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.predict([say("uvwxyz", 20), say("abcdefg", 20), say("mnopqrs", 20)])["lang"]) == {"a", "m", "z"}


def test_large_page_ids_keep_their_digits(spark, scratch_dir):
    large = 2**60
    rows = [(large + 1, "u", "same"), (large, "u", "same"), (None, None, None), (large + 7, None, "other")]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir)
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archives(archives, scratch_dir).collect()}
    assert found == {large + 1: ("revisit", large), large: ("response", None), None: ("response", None), large + 7: ("response", None)}

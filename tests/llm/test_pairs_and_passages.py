"""Operators with exact results, compared with brute force over small tables."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict
from glob import glob

import numpy as np
import pytest
import xxhash

from tickmetrics.llm import backoff, decontaminate, recompress, simhash
from tickmetrics.llm.components import connected_components
from tickmetrics.session import FREE_SHUFFLES, stage, stage_for_now


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    group = {f: f for f in prints}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= distance:
                group[find(a)] = find(b)
    return {f: find(f) for f in group}


def test_fingerprints_and_groups(documents, texts):
    prints = {i: slow_simhash(t) for i, t in texts.items()}
    group = slow_components(set(prints.values()), 2)
    smallest = defaultdict(lambda: math.inf)
    for i, f in prints.items():
        smallest[group[f]] = min(smallest[group[f]], i)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert found == {i: (f, smallest[group[f]]) for i, f in prints.items()}


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowded", [0, 64])
def test_links_of_crowded_and_other_blocks(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(distance)
    prints = {0, 1 << 63, 3}
    for _ in range(40):
        start = rng.getrandbits(64)
        prints |= {start, start ^ 1 << rng.randrange(64), start ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    rows = [(i, simhash._signed(f)) for i, f in enumerate(sorted(prints))]
    groups = simhash.near_groups(spark.createDataFrame(rows, "doc_id long, fp long"), distance).collect()
    expected = slow_components(prints, distance)
    first = {}
    for i, f in enumerate(sorted(prints)):
        first.setdefault(expected[f], i)
    assert {r.fp % (1 << 64): r.component_id for r in groups} == {f: first[g] for f, g in expected.items()}


def test_one_row_of_each_group_stays(odd_documents, no_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    prints = [slow_simhash(r.text) for r in odd_documents.collect()]
    rows = kept.collect()
    assert len(rows) == len(set(slow_components(set(prints), 2).values()))
    assert {20, 0} <= {r.doc_id for r in rows} and 21 not in {r.doc_id for r in rows}
    assert simhash.drop_near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 61)} | {101: 100}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_contamination(spark, documents, texts, odd_documents, no_documents):
    items = {1: texts[20][40:200], 2: "Ünï çØDÉ", 3: None, 4: "!?", 5: texts[33][-90:], 6: "never seen words", 7: "x"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items.items():
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    expected = {}
    for i, text in texts.items():
        w, hit, of = words(text), set(), set()
        for at in range(len(w)):
            for n in range(1, 11):
                if tuple(w[at : at + n]) in windows and at + n <= len(w):
                    hit |= set(range(at, at + n))
                    of |= windows[tuple(w[at : at + n])]
        expected[i] = (len(w), len(hit), sorted(of))
    found = decontaminate.contamination_report(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected

    kept = decontaminate.drop_contaminated(odd_documents, benchmark)
    clean = [r for r in odd_documents.collect() if not expected.get(r.doc_id, (0, 0))[1] or r.text == "another text of id three"]
    assert Counter(r.text for r in kept.collect()) == Counter(r.text for r in clean)
    cut = {r.doc_id: r.text for r in decontaminate.cut_contaminated(documents, benchmark).collect()}
    assert {i: len(words(t)) for i, t in cut.items()} == {i: n - hit for i, (n, hit, _) in expected.items()}
    assert cut[1] == texts[1]
    nothing = benchmark.where("item_id = 4")
    assert decontaminate.contamination_report(documents, nothing).where("n_hit > 0").count() == 0
    assert decontaminate.contamination_report(no_documents, benchmark).count() == 0


def test_repeated_passages(documents, texts, odd_documents, no_documents):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][at : at + 50]), i)
    expected = {}
    for i, w in split.items():
        gone = set()
        for at in range(len(w) - 49):
            if first[tuple(w[at : at + 50])] < i:
                gone |= set(range(at, at + 50))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert sum(0 < e[1] < e[0] for e in expected.values()) >= 4
    found = recompress.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    odd = recompress.remove_repeats(odd_documents).collect()
    assert len(odd) == odd_documents.count()
    assert all(r.n_removed == 0 for r in odd if r.doc_id is None or r.doc_id < 5)
    assert recompress.remove_repeats(no_documents).count() == 0


def slow_backoff(texts, longest):
    """``n_words, score`` by text."""
    split = {i: [None, *(t or "").encode().lower().translate(None, backoff._PUNCTUATION).split()] for i, t in texts.items()}
    count = lambda w: Counter(tuple(w[k - n + 1 : k + 1]) for n in range(1, longest + 1) for k in range(max(1, n - 1), len(w)))
    own = {i: count(w) for i, w in split.items()}
    everywhere = Counter()
    for c in own.values():
        everywhere.update(c)
    everywhere[(None,)] = total = sum(len(w) - 1 for w in split.values())

    def chance(i, wording):
        if len(wording) == 1:
            return everywhere[wording] / total
        others = everywhere[wording] - own[i][wording]
        return others / everywhere[wording[:-1]] if others else 0.4 * chance(i, wording[1:])

    out = {}
    for i, w in split.items():
        logs = [math.log10(chance(i, tuple(w[max(0, k - longest + 1) : k + 1]))) for k in range(1, len(w))]
        out[i] = (len(logs), pytest.approx(sum(logs) / len(logs)) if logs else None)
    return out


@pytest.mark.parametrize("chunk_words", [300, 500_000])
def test_backoff_scores(documents, texts, odd_documents, no_documents, monkeypatch, chunk_words):
    monkeypatch.setattr(backoff, "CHUNK_WORDS", chunk_words)
    found = backoff.score_documents(documents).collect()
    assert {r.doc_id: (r.n_words, r.score) for r in found} == slow_backoff(texts, 3)
    assert backoff.score_documents(odd_documents).count() == odd_documents.count()
    assert backoff.score_documents(no_documents).count() == 0


def test_rare_words_have_counts_of_their_own(spark):
    many = " ".join(f"common{i} common{i}" for i in range(70_000))
    texts = {1: many, 2: "rare1 rare2 rare3", 3: "rare4 rare5 rare6", 4: "rare1 rare2 rare7"}
    found = backoff.score_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.score) for r in found} == slow_backoff(texts, 3)


def test_unusual_wording_of_usual_pairs_scores_lower(spark):
    rows = [(i, "one two three") for i in range(4)] + [(i, "four two five") for i in range(4, 8)] + [(8, "one two five")]
    found = backoff.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    scores = {r.doc_id: r.score for r in found}
    assert scores[8] < min(scores[i] for i in range(8))


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in glob(f"{folder}/*/shuffle_*.data")}


def test_a_length_frees_its_shuffle_files_before_the_next(spark, documents):
    chunks = stage(backoff.chunks_of(documents), "test-chunks")
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    for length in (1, 2):
        totals, remove = stage_for_now(backoff.count_wordings(chunks, length, 9), "test-totals")
        assert totals.count() > 100
        remove()
    end = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert len(left) <= 2  # those of counting the rows here
    assert spark.conf.get(FREE_SHUFFLES) == setting


def test_steps_between_hashes_are_packed_tightly():
    hashes = np.sort(np.random.default_rng(3).integers(0, 1 << 54, 4_700).astype(np.uint64))
    steps = np.diff(hashes, prepend=np.uint64(0))
    packed = backoff._pack(steps)
    assert (backoff._unpack(packed) == steps).all()
    assert len(packed) < 5.5 * len(steps)

"""Small made-up documents with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, hash string, items string, group string"


def sentence(rng: random.Random, n: int, words: int = 3_000) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    """Distinct ids; passages, whole texts and white space repeat among them."""
    rng = random.Random(5)
    passage, base = sentence(rng, 70), sentence(rng, 300)
    out = {i: sentence(rng, rng.randrange(1, 200)) for i in range(20)}
    out |= {20: base, 21: base, 22: base.replace("w1", "W1"), 23: f"{out[3]} {passage} {out[4]}", 24: f"{passage}\n{out[5]}"}
    out |= {25: "same " * 120, 26: "same " * 90 + "end", 27: "a b " * 60, 28: "a b " * 45 + "c", 29: "", 30: None, 31: " \n\t "}
    out |= {32: "Ünï ÇØDÉ 漢字 " * 9, 33: sentence(rng, 12_000), 34: "x", 35: "...", 36: passage[: len(passage) // 2]}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{i % 2}", 0.5, "h", "i", "g") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """``documents`` with repeated rows, repeated ids and rows without an id."""
    more = [(None, "no id", None, None, None, None, None, None)] * 2
    more += [(None, None, None, None, None, None, None, None), (3, "another text of id three", None, "s1", 0.1, None, None, None)]
    return documents.unionByName(documents.where("doc_id < 5")).unionByName(spark.createDataFrame(more, SCHEMA))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

"""Documents made up for the tests, odd rows among them, and shared storage for intermediates."""

from __future__ import annotations

import random

import pytest

from atelier.session import scratch_path
from atelier.sources.tables import WorkArea

SCHEMA = "doc_id long, text string, lang string, source string, key string, component string"


@pytest.fixture(scope="session")
def keep(spark):
    return WorkArea(spark, scratch_path(spark, "test-corpus")).keep


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Random prose with copies, near copies, shared passages and lines, NULLs and an unusual script."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(w + draw.choice(["", "", "", ".\n", ","]) for w in draw.choices(vocabulary, k=n))

    texts = [prose(draw.choice([3, 40, 150])) for _ in range(60)]
    texts += [t.replace(" ", "  ") for t in texts[10:20]]
    passage = prose(30)
    texts += [f"{prose(20)}\n{passage}\n{prose(20)}" for _ in range(8)]
    for t in texts[20:40]:
        words = t.split(" ")
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "one", "One", "two words", "日本語の文 🙂🙂", "x" * 4000, "ab " * 3000, prose(6000)]
    out = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", "k", "c") for k, t in enumerate(texts)]
    draw.shuffle(out)
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)

"""Drawing documents that resemble a target, against a plain count of every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from atelier.llm import importance_resampling as resampling

TARGETS = ["Alpha beta GAMMA, alpha-beta 12", None, "", "été été abc"]


def runs(text: str | None) -> tuple[list[int], int]:
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % 10000 for run in both], len(words)


def expected(rows: list[tuple], targets: list[str | None]) -> dict[int, tuple]:
    found = {row[0]: runs(row[1]) for row in rows}
    corpus = Counter(b for buckets, _ in found.values() for b in buckets)
    target = Counter(b for text in targets for b in runs(text)[0])
    all_s, all_t = corpus.total(), target.total()

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((target[b] + 1) * (all_s + 10000) / ((corpus[b] + 1) * (all_t + 10000))))

    scored = {}
    for doc_id, (buckets, _) in found.items():
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        scored[doc_id] = weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((d for d, (_, words) in found.items() if words >= 20), key=lambda d: (-scored[d][1], d))
    ranks = {d: k + 1 for k, d in enumerate(order[: 25 * len(order) // 100])}
    return {d: (len(found[d][0]), *scored[d], ranks.get(d)) for d in found}


def test_weights_scores_and_ranks_equal_a_plain_count(spark, docs, rows, keep):
    target = spark.createDataFrame([(t,) for t in TARGETS], "text string")
    found = resampling.resample(docs, target, keep).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == expected(rows, TARGETS)


def test_ranks_break_ties_by_id_over_all_ranges(spark, keep):
    scored = keep(spark.range(-50, 950).selectExpr("id AS doc_id", "id % 3 AS score", "'x' AS extra"))
    ranked = resampling.rank_highest(scored, 50, scored["doc_id"] >= 0).where("rank IS NOT NULL").collect()
    order = sorted(range(950), key=lambda d: (-(d % 3), d))[:475]
    assert [r.doc_id for r in sorted(ranked, key=lambda r: r.rank)] == order
    assert sorted(r.rank for r in ranked) == list(range(1, 476))


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a b"), (1, "a " * 30), (1, "a " * 30)]])
def test_empty_tables_and_missing_or_repeated_ids(spark, keep, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    found = resampling.resample(docs, target, keep, percent=100).collect()
    assert len(found) == len(rows)
    assert sorted(r.rank for r in found if r.rank) == ([1, 2] if rows else [])


def test_long_words_and_texts():
    buckets, words = resampling.run_buckets(b"x" * 1_000_000 + b" y" * 100_000)
    assert (len(buckets), words) == (200_001, 100_001)

"""Keys that very many unlike items share: nothing compares all their pairs, and no similar pair is lost."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from atelier.llm import jaccard_join, linking

COMMON = "incomprehensibilities counterrevolutionaries"


def lines(draw: random.Random, n: int) -> list[str]:
    """Lines made up for the test: one pair of long words in all of them, every tenth line nearly the one before."""
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8))) for _ in range(5000)]
    out: list[str] = []
    for k in range(n):
        if k % 10 == 9:
            near = out[-1].split(" ")
            near[draw.choice([0, 1, 4, 5])] = "changed"
            out.append(" ".join(near))
        else:
            own = draw.choices(words, k=10)
            out.append(" ".join([*own[:2], COMMON, *own[2:]]))
    return out


def test_common_keys_are_split_slice_by_slice(spark, keep, monkeypatch):
    monkeypatch.setattr(linking, "SLICE_ROWS", 10)
    # Under each of six keys all items meet; only 2k and 2k + 1 have a token in common.
    postings = keep(spark.range(40).selectExpr("explode(sequence(1L, 6L)) AS key", "id", "5L AS size"))
    read = []

    def tokens(ids):
        found = ids.selectExpr("id", "id div 2 AS token", "1L AS want")
        read.append(found)
        return found

    def verify(pairs):
        return pairs.where("a div 2 = b div 2").select("a", "b")

    groups = {tuple(r) for r in linking.link_groups(postings, 80, verify, keep, tokens, most=10).collect()}
    assert groups == {(k, k // 2 * 2) for k in range(40)}
    assert len(read) == 1


def test_passage_common_to_unlike_documents(spark, keep, monkeypatch):
    monkeypatch.setattr(linking, "PAIRS", 1000)
    monkeypatch.setattr(jaccard_join, "FREQUENT", 0)
    draw = random.Random(1)
    passage = " ".join(f"extraordinarily{k}" for k in range(60))
    rows = [(k, f"{passage} " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(40))) for k in range(0, 1200, 2)]
    rows += [(k + 1, text + " end") for k, text in rows[::20]]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), keep)
    linked = {r.doc_id: r.component_id for r in found.where(F.col("component_id") != F.col("doc_id")).collect()}
    assert linked == {k: k - 1 for k, _ in rows if k % 2}


def test_postings_are_not_copied_before_the_first_links(spark, keep):
    written, postings = [], keep(spark.range(10).selectExpr("7L AS key", "id", "5L AS size"))

    def noted(df):
        written.append(set(df.columns))
        return keep(df)

    def verify(pairs):
        written.append("compared")
        return pairs.select("a", "b")

    groups = {tuple(r) for r in linking.link_groups(postings, 80, verify, noted).collect()}
    assert groups == {(k, 0) for k in range(10)}
    assert not any({"key", "id"} <= columns for columns in written[: written.index("compared")])


@pytest.mark.parametrize("slice_rows", [2_000_000, 3])
def test_unlike_items_are_ruled_out_before_they_are_paired(spark, keep, monkeypatch, slice_rows):
    monkeypatch.setattr(linking, "SLICE_ROWS", slice_rows)
    # Of ten words two may be edited, which flips four bits at most: 0 and 1 are alike, 2 and 3 too.
    bits = {0: 0, 1: 0b1111, 2: -1, 3: -2}
    rows = [(key, k, 10, b) for key in range(5) for k, b in bits.items()]
    postings = keep(spark.createDataFrame(rows, "key long, id long, size long, bits long"))
    compared = []

    def verify(pairs):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return pairs.select("a", "b")

    groups = {tuple(r) for r in linking.link_groups(postings, 80, verify, keep).collect()}
    assert groups == {(0, 0), (1, 0), (2, 2), (3, 2)}
    assert set(compared) == {(0, 1), (2, 3)}

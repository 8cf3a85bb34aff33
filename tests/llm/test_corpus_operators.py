"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from atelier.llm import (
    byte_pairs,
    chunk_dedup,
    jaccard_join,
    mixing,
    personal_data,
    token_counts,
    toxicity,
    vector_search,
)
from atelier.llm.queries import rank_file

WHITE = "[\x20\x09-\x0d]"


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, keep, size, percent):
    sets = {}
    for k, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both * 100 >= len(sets[a] | sets[b]) * percent:
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    found = jaccard_join.similar_documents(docs, keep, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in sets}


def test_equal_documents(docs, rows, keep):
    groups: dict[str, list] = {}
    for k, text, *_ in rows:
        groups.setdefault(re.sub(WHITE, "", text or ""), []).append((-len(text or ""), k))
    want = {
        k: (min(g)[1], len(g), min(g)[1] == k, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, k in g
    }
    found = chunk_dedup.equal_documents(docs, keep).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def test_tokens_equal_the_library_and_decode_to_the_text(docs, rows):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(rank_file()), special_tokens={})
    found = {r.doc_id: r for r in byte_pairs.token_ids(docs, rank_file()).collect()}
    for k, text, *_ in rows:
        assert found[k].ids == library.encode_ordinary(text or "")
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_counts_after_edits_equal_new_counts():
    pairs, draw = byte_pairs.encoder(rank_file()), random.Random(2)
    parts = ["a", "b", "'", "ll", " ", "  ", "\n", "1", "é", "漢", "!", " the", "s"]
    for _ in range(200):
        tree = token_counts.TokenTree("".join(draw.choices(parts, k=draw.choice([0, 5, 600]))), pairs)
        for _ in range(3):
            start = draw.randint(0, len(tree.text))
            end = min(len(tree.text), start + draw.choice([0, 2, 200]))
            tree.replace(start, end, "".join(draw.choices(parts, k=draw.choice([0, 3, 80]))))
            assert tree.tokens == pairs.piece_counts([tree.text])[0][1].sum()


def test_small_sources_get_more_passes(docs, rows, keep):
    passes = keep(mixing.source_passes(docs, repeats=2.0))
    got = {r.source: r for r in passes.collect()}
    assert abs(sum(r.weight for r in got.values()) - 1) < 1e-9 and all(1 <= r.passes <= 2 for r in got.values())
    mixed = mixing.mix_sources(docs, passes).collect()
    assert {r.doc_id for r in mixed} == {r[0] for r in rows}
    even = mixing.source_passes(docs, repeats=None, entropy=float(np.log(len(got)))).collect()
    assert max(r.weight for r in even) - min(r.weight for r in even) < 1e-3


def test_size_of_a_source_does_not_depend_on_spaces(spark):
    texts = [(k, "天地玄黄宇宙洪荒" * 20, "large") for k in range(40)] + [(k, "some words " * 4, "small") for k in range(40, 80)]
    df = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = {r.source: (r.passes, r.blocks) for r in mixing.source_passes(df, repeats=2.0).collect()}
    assert got["large"] == (1, 0) and got["small"][0] == 2
    counted = df.withColumn("n_tokens", F.when(F.col("source") == "small", 900).otherwise(3))
    assert {r.source: r.tokens for r in mixing.source_passes(counted).collect()} == {"large": 120, "small": 36000}


def test_nearest_vectors(spark):
    random_rows = np.random.default_rng(3).normal(size=(700, 12)).round(2)
    random_rows[100:160] = random_rows[100]
    vectors = [(k, v.tolist()) for k, v in enumerate(random_rows)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    df = spark.createDataFrame(vectors, "id long, vector array<double>")
    found = vector_search.nearest_vectors(df.where("id % 20 = 0"), df, k=5, factor=1.0).collect()
    for q in range(0, 700, 20):
        scores = (random_rows * random_rows[q]).sum(axis=1)
        want = [k for k in np.lexsort((np.arange(700), -scores.round(9))) if k != q][:5]
        assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_surrogates_keep_type_and_identity(spark, keep):
    # Names, addresses and secrets are made up for the test.
    text = "Ms. Erna Blank, erna.b@mail.example.com, +1 (366) 555-9807, 61.131.143.218, password=e3b3ed3cc854"
    people = [f"Mr. Person {chr(65 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
    df = spark.createDataFrame([(1, text), (2, text + " again"), (3, None), (4, "\n".join(people))], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.replace_personal_data(df, b"key", keep).collect()}
    assert got[2].text == got[1].text + " again" and got[3].text is None
    assert [x.kind for x in got[1].replaced] == [k for k, _, _ in personal_data.find(text)]
    assert not any(part in got[1].text for part in ("Erna", "erna", "366", "61.131", "e3b3"))
    assert len(set(got[4].text.split("\n"))) == 300


def test_no_part_of_a_name_is_left(spark, keep):
    # The names are made up for the test.
    names = [
        "John Paul Smith", "Jean-Pierre Blanc", "McDonald", "O'Neill", "John F. Kenworth", "Ludwig van Bergen", "de la Cruz",
        "d'Estrelle", "von der Lauen", "SMITH", "Ana María López y García",
    ]
    for name in names:
        assert [(name, "name_m_latin")] == [(f"Mr. {name}'s car"[a:b], kind) for kind, a, b in personal_data.find(f"Mr. {name}'s car")]
    text = "Mr. Will Smith came. Mr. Smith left. Will Smith and Smith's son will call W. Smith, not a Blacksmith."
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.replace_personal_data(df, b"key", keep).first()
    first, last = row.text[4:].split(" came")[0].split(" ")
    initial = row.text.split("call ")[1][0]
    assert row.text == text.replace("Will", first).replace("W.", f"{initial}.").replace(" Smith", f" {last}") and "Smith" not in row.text
    assert {row.text[x.start : x.end] for x in row.replaced} == {f"{first} {last}", last, f"{initial}. {last}"}


def test_toxicity_of_unseen_documents(spark, keep):
    draw = random.Random(4)
    words = [f"w{''.join(draw.choices('abcdefgh', k=5))}" for _ in range(300)]
    rows = []
    for k in range(1200):
        toxic = k % 8 == 0
        rows.append((k, " ".join(draw.choices(words, k=40) + ["nastyword", "vileword"] * toxic), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_labels(df.select("doc_id", "text"), df.select("doc_id", "toxic"), keep)
    unseen = toxicity.score(df, model).where(toxicity.held_out()).collect()
    assert len(unseen) > 200 and np.mean([(r.score >= 0.3) == bool(r.toxic) for r in unseen]) > 0.98

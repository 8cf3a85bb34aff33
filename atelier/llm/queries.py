"""One function per corpus operator, run over a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import (
    byte_pairs,
    chunk_dedup,
    filter_audit,
    importance_resampling,
    jaccard_join,
    mixing,
    personal_data,
    token_counts,
    toxicity,
    vector_search,
)
from atelier.session import scratch_path
from atelier.sources.tables import WorkArea, read_table


def _area(spark: SparkSession) -> WorkArea:
    return WorkArea(spark, scratch_path(spark, "corpus"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents sharing nine tenths of their three-word sequences."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.similar_documents(docs, _area(spark).keep, size=3, percent=90)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text up to white space."""
    docs = read_table(spark, data_dir, "documents")
    return chunk_dedup.equal_documents(docs, _area(spark).keep).drop("recipe")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return byte_pairs.token_ids(docs, rank_file(tokenizer_dir), with_ids=False)


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from those labelled toxic outside the held-out fourth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train_on_labels(docs, labels, _area(spark).keep)
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are read in which pass, when small sources get up to two passes."""
    docs = read_table(spark, data_dir, "documents")
    passes = _area(spark).keep(mixing.source_passes(docs, repeats=2.0))
    return mixing.mix_sources(docs, passes).select("doc_id", "source", "pass", "turn")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.nearest_vectors(vectors.where("id % 20 = 0"), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"surrogates") -> DataFrame:
    """Every document with personal data and secrets replaced; give a key of your own to keep them private."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.replace_personal_data(docs, key, _area(spark).keep)


def token_counts_after_masking(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document before and after its personal data is masked by its kind."""
    docs = read_table(spark, data_dir, "documents")

    def masks(text: str) -> list[token_counts.Edit]:
        return [(start, end, f"[{kind}]") for kind, start, end in personal_data.find(text)]

    return token_counts.counts_after_edits(docs, masks, rank_file(tokenizer_dir))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fourth of the documents, drawn so that their words resemble the benchmark's."""
    docs, target = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = importance_resampling.resample(docs, target, _area(spark).keep)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove at each step of every order, by language."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_audit.audit_texts(docs, labels, _area(spark).keep)

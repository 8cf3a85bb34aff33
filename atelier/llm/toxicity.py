"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

There are no reliable clean examples: text that nobody reported may be toxic.
The classifier therefore learns from positive and unlabelled documents. With
the share of toxic text in the corpus (the class prior) the risk on clean
text can be estimated from the two, and is kept from becoming negative, which
would mean overfitting.

The features of a document are which of its words and beginnings of words are
telling, i.e. differ in frequency between the examples and the unlabelled text. Counting and scoring
run on the executors, over all text; the driver sees ``SAMPLE`` documents of each
kind at most (on average), reduced to those features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.text_arrays import LOWER_VALUES, list_array, map_batches, range_hashes, text_slices, words
from atelier.operators.components import Keep

#: Documents of each kind to learn from, on average; all if there are fewer.
SAMPLE = 20_000
#: Telling words that the classifier looks at.
FEATURES = 2_000
#: Bytes of a word's beginning, which its inflected forms share.
STEM = 6
#: How many standard errors apart the frequencies of a telling word are.
APART = 6.0
#: The estimated risk on clean text may fall so far below zero, for the prior is an estimate too.
SLACK = 0.1
#: Letters are ASCII letters and all bytes of other scripts.
GAP = np.array([not (chr(b).isalpha() or b >= 128) for b in range(256)])


def _documents(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the words and beginnings of each row, at most twice each.

    With sorted ``known`` hashes: only these, by their place in ``known``; a
    second occurrence has the place ``len(known)`` further on.
    """
    starts, ends, first = words(data, offsets, GAP)
    hashes = range_hashes(data, starts, ends, LOWER_VALUES).view(np.int64)
    stems = range_hashes(data, starts, np.minimum(ends, starts + STEM), LOWER_VALUES).view(np.int64)
    hashes = np.concatenate([hashes, ~stems])
    rows = np.tile(np.repeat(np.arange(len(first) - 1), np.diff(first)), 2)
    if known is not None:
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        rows, hashes = rows[hit], at[hit]
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    same = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
    again = np.append(False, same)[: len(rows)]
    more = np.append([False, False], same[1:] & same[:-1])[: len(rows)]
    if known is not None:
        hashes = hashes + len(known) * again
    return rows[~more], hashes[~more]


@dataclass
class ToxicityModel:
    """Weights of telling words; ``words`` are their sorted hashes.

    Each has a weight for its first occurrence and one more for its second.
    """

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, at = _documents(data, offsets, self.words)
        total = np.bincount(rows, self.weights[at], len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(rows: np.ndarray, words_at: np.ndarray, toxic: np.ndarray, prior: float, features: int, steps: int = 2000) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of positive and unlabelled documents (Adam, all rows in each step)."""
    weights, moment, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    positives, unlabelled = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        total = np.bincount(rows, weights[words_at], len(toxic)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        clean = -np.log1p(-np.minimum(p, 1 - 1e-12))  # loss if the document is clean
        clean_risk = clean[~toxic].mean() - prior * clean[toxic].mean() if toxic.any() and not toxic.all() else 0.0
        as_clean = np.where(toxic, -prior * p / positives, p / unlabelled)
        slope = np.where(toxic, prior * (p - 1) / positives, 0) + as_clean if clean_risk >= -SLACK else -as_clean
        change = np.append(np.bincount(words_at, slope[rows], features), slope.sum())
        change[:-1] += 2e-5 * weights[:-1]
        moment = 0.9 * moment + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        weights -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _frequencies(texts: DataFrame) -> DataFrame:
    """(word, n): in how many of ``texts`` each word and each beginning occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                at, hashes = _documents(data, offsets, None)
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (at[1:] != at[:-1]))[: len(at)]
                found, counts = np.unique(hashes[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["word", "n"])

    return map_batches(texts.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(toxic: DataFrame, unlabelled: DataFrame, prior: float, keep: Keep, sample: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Learn from the column text of confirmed ``toxic`` and of ``unlabelled`` documents.

    ``prior`` is the share of toxic documents in ``unlabelled``. Words are
    counted in all documents; weights are fitted on about ``sample`` of each
    kind, chosen by a hash of all columns given. Without toxic examples every
    score is the prior.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                at, hashes = _documents(data, offsets, None)
                counts = np.bincount(at, minlength=len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)), list_array(hashes, counts)], ["toxic", "words"])

    def some(df: DataFrame, label: bool, size: int) -> DataFrame:
        picked = F.pmod(F.xxhash64(*df.columns, F.lit(7)), F.lit(1_000_000)) < int(min(1.0, sample / max(size, 1)) * 1_000_000)
        return df.where(picked).select(F.lit(label).alias("toxic"), "text")

    prior = min(max(prior, 1e-4), 0.999)
    positives, others = max(toxic.count(), 1), max(unlabelled.count(), 1)
    rows = keep(map_batches(some(toxic, True, positives).unionByName(some(unlabelled, False, others)), run, "toxic boolean, words array<long>"))
    none = F.lit(0).cast("long")
    counts = _frequencies(toxic).select("word", F.col("n").alias("p"), none.alias("u")).unionByName(
        _frequencies(unlabelled).select("word", none.alias("p"), F.col("n").alias("u"))
    )
    counts = counts.groupBy("word").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
    p, u = F.col("p") / positives, F.col("u") / others
    telling = F.abs(p - u) / F.sqrt((F.col("p") + F.col("u") + 1) / (positives + others)) * (positives * others / (positives + others)) ** 0.5
    best = counts.where("p + u >= 5").withColumn("telling", telling).where(F.col("telling") > APART).orderBy(F.desc("telling"), "word").limit(features)
    known = np.sort(np.array([r.word for r in best.select("word").collect()], np.int64))

    def known_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            hashes, ends = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            at = np.repeat(np.arange(len(lists)), ends)
            hit = np.isin(hashes, known)
            places = np.searchsorted(known, hashes[hit])
            again = np.append(False, (places[1:] == places[:-1]) & (at[hit][1:] == at[hit][:-1]))[: len(places)]
            found = list_array(places + len(known) * again, np.bincount(at[hit], minlength=len(lists)))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["toxic", "words"])

    found = map_batches(rows, known_only, "toxic boolean, words array<long>").collect()
    labels = np.array([r.toxic for r in found], bool)
    if not labels.any():
        return ToxicityModel(known, np.zeros(2 * len(known)), float(np.log(prior / (1 - prior))))
    at = np.repeat(np.arange(len(found)), [len(r.words) for r in found])
    word = np.array([w for r in found for w in r.words], np.int64)
    return ToxicityModel(known, *_fit(at, word, labels, prior, 2 * len(known)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column score, from 0 to 1, of the column text.

    Only the text counts. NULL and empty texts get the score of a text
    without telling words. All other columns are kept.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(data, offsets) for _, data, offsets in text_slices(batch.column(place))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))], [*batch.schema.names, "score"]
            )

    schema = docs.drop("score").schema.add("score", "double")
    return map_batches(docs.select(*[c for c in docs.columns if c != "score"]), run, schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fourth of all documents whose labels are never learnt from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(4)) == 2


def train_on_labels(docs: DataFrame, labels: DataFrame, keep: Keep, sample: int = SAMPLE) -> ToxicityModel:
    """Train on toxic documents of ``labels`` (doc_id, toxic) and all other text as unlabelled.

    Held-out rows take no part. The prior is the share of toxic rows among
    the labelled ones. A label counts once for each document; NULL labels are none.
    Of the toxic documents ``sample`` are learnt from, or all if there are fewer.
    Their ids are sent to every task, so that texts stay where they lie.
    """
    learnt = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    prior = learnt.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.where(~held_out()).select("doc_id", "text")
    chosen = learnt.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id")
    return train(keep(texts.join(F.broadcast(chosen), "doc_id", "left_semi")), texts, prior, keep)

"""Documents whose sets of word n-grams overlap: a Jaccard join by sparse product.

Documents and their n-grams form a sparse incidence matrix; its product with
itself counts the n-grams that two documents share. The product is taken in
blocks of columns (the shuffle deals out n-grams), and size bounds keep it
small:

* Under one order of all n-grams, two sets of similarity t or more share one
  of their first ``n - ceil(t n) + 1`` n-grams. Only those columns enter the
  product. Long n-grams come first, since unrelated texts seldom share them,
  and the most frequent ones last, so that passages which many documents
  share seldom enter the product.
* Sets whose sizes differ by more than the factor t can't be similar. Nor can
  sets that have too few n-grams left from their first shared one on.
* A pair sharing c of these columns shares ``c + max(n - first)`` at most;
  pairs below the overlap that their sizes ask for go before the full count.

Documents with equal sets are one row of the matrix. Near copies are compared
through anchors (see ``linking``), so a group of n copies needs about n
comparisons. An n-gram is its length and 56 bits of hash; sets are equal if 128 bits of digest and
their sizes are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.linking import link_groups, shared_postings
from atelier.llm.text_arrays import LOWER_VALUES, list_array, map_batches, mix, range_hashes, text_slices, words
from atelier.operators.components import Keep
from atelier.sources.tables import release

#: So many of the most frequent n-grams are put last in the order (8 bytes each, sent to every task).
FREQUENT = 1 << 17
SETS = "doc_id long, n_shingles long, d1 long, d2 long, shingles array<long>"


def _first(n: np.ndarray | int, percent: int):
    """Number of leading n-grams of which similar sets share one."""
    return n - (n * percent + 99) // 100 + 1


def _keys(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of n-grams that sort by falling length in bytes."""
    return (np.uint64(255) - np.minimum(lengths, 255).astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))


def _sets(batches: Iterator[pa.RecordBatch], size: int, pick: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    odd = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            starts, ends, first = words(data, offsets)
            w = range_hashes(data, starts, ends, LOWER_VALUES)
            grams = np.zeros(max(len(w) - size + 1, 0), np.uint64)
            for k in range(size):
                grams += w[k : k + len(grams)] * odd[k]
            letters = np.concatenate([[0], np.cumsum(ends - starts)])  # white space doesn't count
            grams = _keys(mix(grams), letters[size:] - letters[: len(grams)])
            lists, digests = [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                if b - a >= size:
                    found = np.unique(grams[a : b - size + 1])
                elif b > a:
                    whole = np.atleast_1d((w[a:b] * odd[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a))
                    found = _keys(mix(whole), letters[b : b + 1] - letters[a : a + 1])
                else:
                    found = w[:0]
                digests.append((len(found), mix(found).sum(dtype=np.uint64), mix(~found).sum(dtype=np.uint64)))
                lists.append(pick(found))
            table = np.array(digests, np.uint64).reshape(-1, 3).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, len(lists)).cast(pa.int64()),
                    *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(3)),
                    list_array(np.concatenate(lists).view(np.int64), np.array([len(x) for x in lists])),
                ],
                ["doc_id", "n_shingles", "d1", "d2", "shingles"],
            )


def shingle_sets(docs: DataFrame, size: int, pick=lambda found: found) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, digest and what ``pick`` takes of its sorted hashes."""
    return map_batches(docs.select("doc_id", "text"), lambda batches: _sets(batches, size, pick), SETS)


def similar_documents(docs: DataFrame, keep: Keep, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's n-gram set size and the smallest doc_id reachable by similar sets.

    ``docs`` needs doc_id and text; further columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z lower-cased. A
    text of fewer than ``size`` words has one n-gram, all of it. Two sets are
    similar if their intersection has at least ``percent`` hundredths of
    their union. NULL, empty and blank texts have an empty set and are similar to
    nothing. Rows that repeat a doc_id count as versions of one document. A
    row without doc_id gets the component of the rows with an equal set, or
    NULL. Returns doc_id, n_shingles, component_id, one row per input row.
    """
    sets = keep(shingle_sets(docs, size, lambda found: found[: _first(len(found), percent) * 3 // 2]))
    classes = keep(
        sets.where("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("id")).dropna()
    )
    kept = classes.select("id").distinct()
    counts = (
        sets.join(kept, sets.doc_id == kept.id, "left_semi")
        .select(F.explode("shingles").alias("key"))
        .groupBy("key")
        .count()
        .where("count >= 16")
        .orderBy(F.desc("count"), "key")
        .limit(FREQUENT)
    )
    frequent = np.sort(np.array([r.key for r in counts.toLocalIterator()], np.int64).view(np.uint64))

    def leading(found: np.ndarray) -> np.ndarray:
        if len(frequent):
            last = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
            found = np.concatenate([found[~last], found[last]])
        return found[: _first(len(found), percent)] if len(found) else found

    whole, sets = sets, keep(sets.drop("shingles"))
    release(whole)
    columns = keep(shingle_sets(docs, size, leading).select("doc_id", "n_shingles", "shingles"))
    postings = keep(
        shared_postings(
            columns.join(kept, columns.doc_id == kept.id, "left_semi")
            .select(F.posexplode("shingles").alias("place", "key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
            .select("key", "id", "size", (F.col("size") - F.col("place")).alias("room"))
        )
    )

    compared: list[DataFrame] = []

    def possible(shared: Column) -> Column:
        asked = F.ceil(F.col("total") * percent / (100 + percent) - 1e-6)
        return shared + F.floor(F.col("larger") * percent / 100 + 1) >= asked

    def verify(pairs: DataFrame) -> DataFrame:
        # Whole sets take more room than all else, and those of the comparison before are done with.
        while compared:
            release(compared.pop())
        one, two = (columns.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_first")) for c in "ab")
        pairs = keep(
            pairs.join(one, "a").join(two, "b").where(possible(F.size(F.array_intersect("a_first", "b_first")))).select("a", "b")
        )
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = keep(shingle_sets(docs.join(ids, "doc_id", "left_semi"), size).select("doc_id", "n_shingles", "shingles"))
        compared.extend([pairs, sets])
        one = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("shingles").alias("x"))
        two = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), F.col("shingles").alias("y"))
        overlap = F.size(F.array_intersect("x", "y"))
        return (
            pairs.join(one, "a")
            .join(two, "b")
            .where(overlap * 100 >= (F.col("n") + F.col("m") - overlap) * percent)
        )

    def tokens(ids: DataFrame) -> DataFrame:
        found = shingle_sets(docs.join(ids, docs.doc_id == ids.id, "left_semi"), size)
        n = F.col("n_shingles")
        want = n - F.ceil(n * percent / 100 - 1e-6) + 1
        return found.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), F.explode("shingles").alias("token"), want.alias("want"))

    labels = link_groups(postings, percent, verify, keep, tokens)
    labelled = classes.join(labels, "id", "left").select(
        "n_shingles", "d1", "d2", F.coalesce("component", "id").alias("component_id")
    )
    while compared:
        release(compared.pop())
    return sets.join(labelled, ["n_shingles", "d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, keep: Keep, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group of similar documents.

    Rows without doc_id stay. Of rows that repeat a doc_id all stay or go.
    """
    groups = similar_documents(docs, keep, size, percent)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti")

"""Draw documents that resemble a target collection.

Every text is turned into its runs of consecutive words, each counted in one
of a fixed number of buckets. A bucket that is commoner in the target than in
the corpus speaks for a document, and the mean over a document's runs is its
weight. Adding Gumbel noise to the weights and taking the highest sums draws
without replacement, in proportion to the exponentials of the weights.

Texts are scanned once. What is written for a document is its list of bucket
numbers, about half the size of its text, from which both the corpus counts
and the weights are computed. The driver holds one number per bucket.

Only the columns named are read, so others may have any name. A NULL text has
no words. Documents without words weigh 0. Rows with the same id get the same
noise and are ranked one after the other; a NULL id counts as empty text and
sorts first. Without a target or a corpus all gains come from the smoothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.text_arrays import map_batches
from atelier.operators.components import Keep

BUCKETS = 10_000
LONGEST_RUN = 2
#: Each score's documents are ranked in this many ranges of ids.
ID_RANGES = 64

# ASCII letters in lower case, digits kept, every other ASCII character a space.
_FOLDED = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_SPACES = regex.compile(rb"  +")


def run_pattern(words: int) -> regex.Pattern:
    """A run of ``words`` whole words, separated by single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (words - 1))


def run_buckets(text: bytes, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """(bucket of every run of 1 to ``longest`` words in UTF-8 ``text``, number of words)."""
    line = _SPACES.sub(b" ", text.translate(_FOLDED)).strip(b" ")
    found = [
        np.fromiter((zlib.crc32(run[0]) for run in run_pattern(n).finditer(line, overlapped=True)), np.uint32)
        for n in range(1, longest + 1)
    ]
    return np.concatenate(found) % np.uint32(buckets), len(found[0])


def document_buckets(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, runs) of ``docs`` (doc_id, text); runs are bucket numbers of 4 or 2 bytes."""
    width = _width(buckets)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                runs, words = [], []
                for text in part["text"].cast(pa.large_binary()):
                    found, n_words = run_buckets(text.as_py() or b"", longest, buckets)
                    runs.append(found.astype(width).tobytes())
                    words.append(n_words)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words, pa.int64()), pa.array(runs, pa.binary())],
                    ["doc_id", "n_words", "runs"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), scan, f"doc_id {kind}, n_words long, runs binary")


def _width(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def _joined(runs: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a batch, and how many each row has."""
    rows = [np.frombuffer(row.as_buffer(), width) if row.is_valid else np.zeros(0, width) for row in runs]
    return np.concatenate(rows) if rows else np.zeros(0, width), np.array([len(r) for r in rows], np.int64)


def bucket_counts(runs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n) over all rows of ``document_buckets``; a task sends one number per bucket."""
    width = _width(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch["runs"], width)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return map_batches(runs.select("runs"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, gain): a thousand times the log ratio of smoothed shares in ``target`` and ``corpus``."""
    both = corpus.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(
        target.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t"))
    )
    every = both.unionByName(corpus.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t")))
    counts = every.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    sums = counts.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))

    def above(name: str, by: int) -> Column:
        return F.col(name).cast("double") + by

    ratio = above("t", 1) * above("all_s", buckets) / (above("s", 1) * above("all_t", buckets))
    return counts.join(F.broadcast(sums)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def weigh(runs: DataFrame, gains: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each document's runs, rounded down."""
    table = np.zeros(buckets, np.int64)
    for row in gains.collect():  # one row per bucket
        table[row["bucket"]] = row["gain"]
    width = _width(buckets)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = _joined(batch["runs"], width)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            sums = np.concatenate([[0], np.cumsum(table[found])])
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(lengths, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(lengths), pa.array(weights)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    kind = runs.schema["doc_id"].dataType.simpleString()
    return map_batches(runs, apply, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """A thousand times a standard Gumbel variate, rounded down, drawn from a digest of seed and doc_id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def rank_highest(scored: DataFrame, percent: int, eligible: Column) -> DataFrame:
    """``scored`` (written, with doc_id and score) with the rank of the highest ``percent`` of eligible rows.

    Ranks are summed from counts of each score, then of ranges of ids within
    it, so no task sorts more than one such range. The number of different
    scores doesn't grow with the rows: weights and noise are whole thousandths.
    """
    rows, low, high = scored.where(eligible).agg(F.count("score"), F.min("doc_id"), F.max("doc_id")).first()
    wanted = rows * percent // 100
    span = float(high) - float(low) + 1 if high is not None else 1.0
    part = F.floor((F.col("doc_id").cast("double") - float(low or 0)) / span * ID_RANGES)
    placed = scored.withColumn("_part", F.when(eligible, F.coalesce(part, F.lit(-1))))
    cells = placed.where(eligible).groupBy("score", "_part").agg(F.count("score").alias("_n"))
    scores = cells.groupBy("score").agg(F.sum("_n").alias("_n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    higher = scores.select("score", F.sum("_n").over(before.orderBy(F.desc("score"))).alias("_higher"))
    within = F.sum("_n").over(before.partitionBy("score").orderBy("_part"))
    cells = cells.select("score", "_part", within.alias("_within")).join(higher, "score")
    place = F.row_number().over(Window.partitionBy("score", "_part").orderBy("doc_id"))
    rank = place + F.coalesce("_higher", F.lit(0)) + F.coalesce("_within", F.lit(0))
    ranked = placed.join(cells, ["score", "_part"], "left").withColumn("rank", F.when(F.col("_part").isNotNull(), rank))
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long")).drop(
        "_part", "_higher", "_within"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    keep: Keep,
    percent: int = 25,
    min_words: int = 20,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = 7,
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of all ``docs`` (doc_id, text).

    Drawn documents have a rank from 1 on, others NULL. ``percent`` of the
    documents with at least ``min_words`` words are drawn to resemble the texts
    of ``target`` (text).
    """
    runs = keep(document_buckets(docs, longest, buckets))
    wanted = document_buckets(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets), buckets)
    scored = keep(weigh(runs, gains, buckets).withColumn("score", F.col("weight") + gumbel_noise(seed)))
    return rank_highest(scored, percent, F.col("n_words") >= min_words)

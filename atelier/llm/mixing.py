"""Mix the sources of a corpus to target weights.

A source with share p of the corpus, in tokens or bytes, gets a weight in proportion to p ** a.
With a = 1 the corpus stays as it is; smaller exponents favour small sources.
The exponent is found by bisection, so that the weights have a given entropy or no
source is repeated too often.

The weights are realised by passes over each source. Documents have a fixed
pseudo-random order within their source, in blocks; a source gets whole
passes, and the rest of its budget is the first blocks. Each pass
has its blocks in another order. Whether a document is in the last pass
follows from its block alone, so texts are read once and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of each source; a budget is met to within one block.
BLOCKS = 4096


def text_size(docs: DataFrame) -> Column:
    """Size of a text by default: its tokens if ``docs`` has them in n_tokens, else its UTF-8 bytes."""
    size = F.col("n_tokens") if "n_tokens" in docs.columns else F.octet_length("text")
    return F.coalesce(size, F.lit(0)).cast("long")


def _block(seed: int) -> Column:
    """Block of a row within its source."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BLOCKS)).cast("int")


def _exponent(repeats: float | None, entropy: float | None) -> Column:
    """Smallest exponent in [0, 1] that meets the limit, for the column shares."""

    def powers(a: Column) -> Column:
        return F.transform("shares", lambda p: F.pow(p, a))

    def total(xs: Column) -> Column:
        return F.aggregate(xs, F.lit(0.0), lambda s, x: s + x)

    def meets(a: Column) -> Column:
        if entropy is None:
            return F.pow(F.array_max("shares") / F.array_min("shares"), 1 - a) <= repeats
        # Entropy of w = p^a / z is log z - a * sum(p^a log p) / z.
        z = total(powers(a))
        inner = total(F.transform("shares", lambda p: F.pow(p, a) * F.log(p)))
        return F.log(z) - a * inner / z <= entropy

    def halve(x: Column, _: Column) -> Column:
        middle = (x.lo + x.hi) / 2
        good = meets(middle)
        return F.struct(F.when(good, x.lo).otherwise(middle).alias("lo"), F.when(good, middle).otherwise(x.hi).alias("hi"))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(50)), start, lambda x, k: halve(x, k))
    return F.when(meets(F.lit(0.0)), 0.0).otherwise(found.hi)


def source_passes(
    docs: DataFrame, repeats: float | None = 2.0, entropy: float | None = None, budget: int | None = None,
    size: Column | None = None, seed: int = 1,
) -> DataFrame:
    """Weight of each source and how often its documents are passed over.

    Give either ``repeats``, how much more often than the largest source a
    source may be passed over, or the ``entropy`` of the weights in nats,
    which is met as far as exponents from 0 to 1 allow. ``budget`` is the size of the
    result in the unit of ``size`` (see ``text_size``); without it, the budget
    is the smallest with one pass over every source. NULL is a source of its
    own. A source of size zero has weight zero and one pass. Returns source,
    tokens, exponent, weight, passes and blocks: rows of blocks below
    ``blocks`` are in one more pass.
    """
    rows = docs.select("source", _block(seed).alias("block"), (text_size(docs) if size is None else size).alias("n"))
    blocks = rows.groupBy("source", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("block")))
    sources = blocks.groupBy("source").agg(
        F.sum("n").alias("tokens"), F.sort_array(F.collect_list(F.struct("upto", "block"))).alias("ends")
    )
    everything = sources.agg(F.filter(F.collect_list(F.col("tokens").cast("double")), lambda t: t > 0).alias("t"))
    shares = everything.select(
        F.transform("t", lambda x: x / F.aggregate("t", F.lit(0.0), lambda s, y: s + y)).alias("shares"),
        F.aggregate("t", F.lit(0.0), lambda s, y: s + y).alias("all"),
    ).withColumn("exponent", F.when(F.size("shares") > 0, _exponent(repeats, entropy)))
    powers = F.aggregate("shares", F.lit(0.0), lambda s, p: s + F.pow(p, F.col("exponent")))
    one_pass = F.aggregate("shares", F.lit(0.0), lambda s, p: F.greatest(s, F.pow(p, 1 - F.col("exponent"))))
    shares = shares.select(
        "exponent", "all", powers.alias("z"),
        (F.lit(float(budget)) if budget is not None else F.col("all") * one_pass * powers).alias("budget"),
    )
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.col("all"), "exponent") / F.col("z")).otherwise(0.0)
    exact = F.when(F.col("tokens") > 0, F.col("budget") * F.col("weight") / F.col("tokens")).otherwise(1.0)
    # Rounding in the last digits must not cost a whole pass.
    return (
        sources.join(F.broadcast(shares))
        .withColumn("weight", weight)
        .withColumn("exact", exact + 1e-9)
        .withColumn("passes", F.floor("exact").cast("int"))
        .withColumn("rest", (F.col("exact") - F.col("passes")) * F.col("tokens"))
        .withColumn("within", F.filter("ends", lambda e: (e.upto > 0) & (e.upto <= F.col("rest"))))
        .withColumn("blocks", F.when(F.size("within") > 0, F.array_max(F.transform("within", lambda e: e.block)) + 1).otherwise(0))
        .select("source", "tokens", "exponent", "weight", "passes", "blocks")
    )


def mix_sources(docs: DataFrame, passes: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, each as often as the ``passes`` of its source say.

    Adds the columns pass (from 1) and turn; a reader who takes the rows by
    pass and turn gets each pass in another order of its blocks. All columns
    of ``docs`` are kept.
    """
    own = passes.select(F.col("source").alias("_source"), F.col("passes").alias("_passes"), F.col("blocks").alias("_blocks"))
    rows = docs.withColumn("_block", _block(seed)).join(own, F.col("source").eqNullSafe(F.col("_source")))
    times = F.col("_passes") + (F.col("_block") < F.col("_blocks")).cast("int")
    return (
        rows.withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>"))))
        .withColumn("turn", F.xxhash64(F.lit(seed), "pass", "_block"))
        .drop("_block", "_source", "_passes", "_blocks")
    )

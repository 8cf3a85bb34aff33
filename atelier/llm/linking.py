"""Groups of similar items, found from the keys that they share.

Two items can only be similar if they share a key and their sizes are close.
Comparing all items of a key with each other would grow with the square of a
group of near copies. Here each key's items are first compared with one
anchor, and the components that arise are merged. Pairs inside a component
need no further look, so what is left for the full comparison are keys whose
items lie in several components, and there only pairs across components.

A key that very many items share although they aren't similar is split before
that: its items are compared only if they share one more token, out of those
that are rarest among the items of this key. No similar pair across components
is left out, so the components are those of all similar pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.components import Keep, components_of_links
from atelier.sources.tables import release

Verify = Callable[[DataFrame], DataFrame]
#: Given a column id, the tokens of these items and how many of each item's any order must keep: id, token, want.
Tokens = Callable[[DataFrame], DataFrame]

#: A key with more pairs than this is split.
PAIRS = 1_000_000
#: Keys are paired in so many turns at most, each of so many rows at least, as what one shuffles goes before the next.
SLICES, SLICE_ROWS = 4, 2_000_000


def shared_postings(postings: DataFrame) -> DataFrame:
    """The (key, id, size) rows whose key several ids have."""
    spread = postings.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    return postings.join(spread.where("lo != hi").select("key"), "key")


ITEM = ["id", "size", "component", "room", "bits"]


def _possible(percent: int) -> Column:
    """Whether items ``one`` and ``two`` of different components may be similar, going by this key alone."""
    sizes, room = F.col("one.size") + F.col("two.size"), F.least("one.room", "two.room")
    close = F.least("one.size", "two.size") * 100 >= F.greatest("one.size", "two.size") * percent
    # Of the first key that two sets share, no more than ``room`` can be shared from there on.
    enough = room.isNull() | (room * (100 + percent) >= sizes * percent)
    # No pair that the bits rule out is shuffled: unlike items that share a key are most of all pairs.
    flips = F.bit_count(F.col("one.bits").bitwiseXOR(F.col("two.bits")))
    alike = flips.isNull() | (flips <= 2 * F.floor(F.greatest("one.size", "two.size") * (100 - percent) / 100 + 1e-6))
    return (F.col("one.component") != F.col("two.component")) & close & enough & alike


def _distinct_pairs(rows: DataFrame) -> DataFrame:
    """Each pair once, with the sum of its sizes and the larger size."""
    total, larger = F.col("one.size") + F.col("two.size"), F.greatest("one.size", "two.size")
    return rows.groupBy(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b")).agg(
        F.min(total).alias("total"), F.max(larger).alias("larger")
    )


def _slices(still: DataFrame, rows: int) -> list[DataFrame]:
    """``still``, which has ``rows`` rows at most, by slices of the keys."""
    n = min(SLICES, rows // SLICE_ROWS + 1)
    return [still] if n == 1 else [still.where(F.pmod(F.xxhash64("key"), F.lit(n)) == k) for k in range(n)]


def _in_slices(
    still: DataFrame, rows: int, keep: Keep, pair: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """``pair`` of ``still``, slice by slice of the keys, and the tables kept for it."""
    slices = _slices(still, rows)
    if len(slices) == 1:
        return pair(still), []
    found = [keep(pair(part)) for part in slices]
    pairs = reduce(DataFrame.unionByName, found).groupBy("a", "b")
    return pairs.agg(F.min("total").alias("total"), F.max("larger").alias("larger")), found


def _spread(postings: DataFrame) -> DataFrame:
    """Per key with several components: its largest one, and its number of rows."""
    by_component = postings.groupBy("key", "component").agg(F.count("id").alias("n"))
    keys = by_component.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("rows")
    )
    return keys.where(F.col("most.n") < F.col("rows")).select(
        "key", F.col("most.component").alias("main"), "rows", (F.col("rows") - F.col("most.n")).alias("rest")
    )


def _anchored(still: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of each key's items with one of them, drawn anew for each ``turn``.

    Items with many keys in common have the same one for all, so that they are
    compared once.
    """
    drawn = F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("h"), *ITEM)).alias("two")
    pairs = still.select("key", F.struct(*ITEM).alias("one")).join(still.groupBy("key").agg(drawn), "key").where(_possible(percent))
    return _distinct_pairs(pairs)


def _across(still: DataFrame, percent: int) -> DataFrame:
    """All pairs of each key's items across components."""
    one = still.where("component != main").select("key", "main", F.struct(*ITEM).alias("one"))
    pairs = one.join(still.select("key", F.struct(*ITEM).alias("two")), "key").where(
        _possible(percent) & ((F.col("two.component") == F.col("main")) | (F.col("one.id") < F.col("two.id")))
    )
    return _distinct_pairs(pairs)


def _split(hot: DataFrame, tokens: DataFrame) -> DataFrame:
    """Postings under a key and one more token each, the items' rarest among those of the key."""
    held = hot.join(tokens, "id")
    counts = held.groupBy("key", "token").agg(F.count("id").alias("_n"))
    rank = F.row_number().over(Window.partitionBy("key", "id").orderBy("_n", "token"))
    rarest = held.join(counts.where("_n > 1"), ["key", "token"], "left").withColumn("_n", F.coalesce("_n", F.lit(1)))
    kept = rarest.withColumn("_rank", rank).where((F.col("_rank") <= F.col("want")) & (F.col("_n") > 1))
    return kept.select(F.xxhash64("key", "token").alias("key"), "id", "size", F.lit(None).cast("long").alias("room"), "bits")


def link_groups(
    postings: DataFrame, percent: int, verify: Verify, keep: Keep, tokens: Tokens | None = None, most: int = PAIRS
) -> DataFrame:
    """(id, component) of all ids linked to another; component is the smallest id.

    ``postings`` has columns key, id, size, written to storage and limited to
    shared keys. Similar items share a key, and the smaller has at least
    ``percent`` hundredths of the larger one's size. ``verify`` gets distinct
    candidate pairs (a, b, total, larger) and returns those that are
    similar. A column room may say how many of the item's keys, under the order
    by which keys were chosen, are left from this one on, itself included; it
    is for items that are sets with at least ``percent`` hundredths of their union in common.
    A column bits may hold 64 bits of each item. It is for items that are similar only if no more
    of these differ than twice the part of the larger size that ``percent`` leaves.
    ``total`` and ``larger`` are the sum and the maximum of both
    sizes. Keys with over ``most`` pairs left are split by ``tokens``, if given:
    whatever order puts them in, similar items of one key must share one of
    their first ``want`` tokens.
    """
    links, labels, before, turn = None, None, None, 0
    for column in ("room", "bits"):
        if column not in postings.columns:
            postings = postings.withColumn(column, F.lit(None).cast("long"))
    source = postings
    while True:
        placed = source.withColumn("component", F.col("id"))
        if labels is not None:
            placed = source.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        spread = keep(_spread(placed))
        left, rows = spread.agg(F.sum(F.col("rest") * F.col("rows")), F.sum("rows")).first()
        if not left:
            return postings.select("id", F.col("id").alias("component")).limit(0) if labels is None else labels
        last = left <= 4 * rows or turn > 0 and left > before // 2
        # Before the first links every shared key is open, so the postings needn't be written again.
        untouched = labels is None and not last
        still = placed if untouched else keep(placed.join(spread, "key"))
        if source is not postings:
            release(source)
        turn += 1
        hot = None
        if last:
            large = F.col("rest") * F.col("rows") > most
            if tokens is not None and spread.where(large).limit(1).count():
                shared = still.where(large).select("key", "id", "size", "bits")
                held = keep(tokens(shared.select("id").distinct()))
                hot = reduce(DataFrame.unionByName, [keep(_split(part, held)) for part in _slices(shared, rows)])
                release(held)
            few = still if hot is None else still.where(~large)
            pairs, slices = _in_slices(few, rows, keep, lambda part: _across(part, percent))
        else:
            pairs, slices = _in_slices(still, rows, keep, lambda part: _anchored(part, percent, turn))
        release(spread)
        found = verify(pairs).select("a", "b")
        links = keep(found if links is None else links.unionByName(found))
        for table in slices:
            release(table)
        labels = components_of_links(links, keep)
        if last and hot is None:
            return labels
        if hot is None:
            source, before = source if untouched else still.select("key", "id", "size", "room", "bits"), left
        else:
            source, tokens, turn = hot, None, 0

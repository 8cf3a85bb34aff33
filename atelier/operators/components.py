"""Connected components of linked rows.

Components are found by alternating two star operations on the list of links.
In the first, every node hands its larger neighbours the smallest node it
knows; in the second, every node hands its smaller neighbours that node. Each
step keeps the components as they are and at least halves long chains, so the
links become stars around each component's smallest id after a number of
steps that grows with the logarithm of the longest chain. The loop has no
limit: it ends when a step changes no link.

All steps are aggregates and equi-joins. A node with very many links is
combined map-side and never becomes one task's list of rows. Each step's links are written
to shared storage, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Keep = Callable[[DataFrame], DataFrame]


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node it knows."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def components_of_links(links: DataFrame, keep: Keep) -> DataFrame:
    """(id, component) of every id that occurs in ``links`` (columns a, b).

    The component is the smallest id reachable. NULL ends and links of a row
    to itself are ignored. ``keep`` materialises a DataFrame in shared storage.
    """
    state = keep(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    mark = None
    while True:
        found = state.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(found) == mark:
            return state.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                state.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        mark = tuple(found)
        state = keep(_smaller_neighbours(_larger_neighbours(state)))


def connected_components(rows: DataFrame, id_col: str, link_keys: list[list[str]], keep: Keep) -> DataFrame:
    """Label every row with the smallest ``id_col`` of its component.

    ``rows`` has one row per id; each entry of ``link_keys`` is a list of
    columns whose equal, all-non-NULL values link two rows. Returns
    (id_col, component).
    """
    links = None
    for cols in link_keys:
        keyed = rows.dropna(subset=cols).select(F.col(id_col).alias("a"), *cols)
        first = keyed.groupBy(*cols).agg(F.min("a").alias("b"))
        found = keyed.join(first, cols).select("a", "b")
        links = found if links is None else links.unionByName(found)
    labels = components_of_links(links, keep).withColumnRenamed("id", id_col)
    return rows.join(labels, id_col, "left").select(id_col, F.coalesce("component", id_col).alias("component"))


def component_sizes(labels: DataFrame, id_col: str) -> DataFrame:
    """Labels with the number of rows in each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(id_col, "component", "component_size")

"""How document filters interact, whatever order they are applied in.

One table per filter lists the ids that fail it. Joins with these tables, left
semi for those that fail and left anti for those that pass, tell which documents
survive each set of filters. What a filter removes depends only on the set
applied before it, not on that set's order, so the 32 sets of five filters stand
for all 120 orders. Every document carries the sets it survives as bits of one
number, and documents that agree in it are then counted together.

Texts are read once. The joins move ids and a few bytes for each.

Repeated ids are judged together: all rows with an id fail a filter if one of
them does. Rows without an id pass every filter. A NULL part is the empty
string. Without documents there are no parts and no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.operators.components import Keep

GAPS = r"[\x20\x09-\x0D]+"


def text_failures() -> dict[str, Column]:
    """Conditions on a column ``text`` (NULL: empty) by which a document fails."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, GAPS), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame, keep: Keep) -> DataFrame:
    """Ids of ``docs`` (doc_id, digest; written) whose digest a smaller id has.

    At most a thousand digests can each have over a thousandth of all rows.
    Their first ids are sent to every task, so that their rows stay in place.
    """
    groups = keep(docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("digest").alias("n")).where("n > 1"))
    common = F.broadcast(groups.where(F.col("n") > docs.count() / 1000))
    others = docs.join(common, "digest", "left_anti").join(groups, "digest")
    return docs.join(common, "digest").unionByName(others).where("doc_id > first").select("doc_id")


def surviving_sets(docs: DataFrame, failing: dict[str, DataFrame], keep: Keep) -> DataFrame:
    """``docs`` with ``survives``: bit S is set if the document passes every filter of set S.

    Filter number k, in the order of ``failing``, belongs to the sets whose
    number has bit k. Ids may repeat in the tables of ``failing``.
    """
    everything = (1 << (1 << len(failing))) - 1
    state = docs.withColumn("survives", F.lit(everything).cast("long"))
    for k, ids in enumerate(failing.values()):
        without = sum(1 << s for s in range(1 << len(failing)) if not s >> k & 1)
        removed = state.join(ids, "doc_id", "left_semi")
        kept = state.join(ids, "doc_id", "left_anti")
        fewer = F.col("survives").bitwiseAND(F.lit(without).cast("long"))
        state = keep(kept.unionByName(removed.withColumn("survives", fewer)))
    return state


def _steps(names: list[str]) -> list[tuple[str, int, str, int, int]]:
    """(order, step, filter, filters before it as a set, filter number) of all orders."""
    return [
        ("".join(order), at + 1, name, sum(1 << names.index(n) for n in order[:at]), names.index(name))
        for order in permutations(names)
        for at, name in enumerate(order)
    ]


def audit(docs: DataFrame, failing: dict[str, DataFrame], losses: list[str], keep: Keep) -> DataFrame:
    """What each filter does at each step of every order, for each part of the documents.

    ``docs`` has doc_id, part and a boolean column for each of ``losses``.
    Returns part, filter_order, step and counts of documents: kept after the
    step, removed by it, redundant (fail its filter but are gone already),
    unique_fails (fail no other filter), shapley (removed by the filter, over
    all orders), and for each of ``losses`` those removed by the step with that
    mark.
    """
    names = list(failing)
    marked = surviving_sets(docs.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), *losses), failing, keep)
    alike = keep(marked.groupBy("part", "survives", *losses).agg(F.count(F.lit(1)).alias("n")))

    def survives(set_number: Column) -> Column:
        return F.getbit("survives", set_number) == 1

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    one, full = 1 << len(names), (1 << len(names)) - 1
    cases = [(before, k) for before in range(one) for k in range(len(names)) if not before >> k & 1]
    case = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(k).alias("k")) for b, k in cases]))
    own = F.call_function("shiftleft", F.lit(1), F.col("k"))
    fails = ~survives(own)
    there, after = survives(F.col("before")), survives(F.col("before") + own)
    counted = alike.withColumn("case", case).select("*", "case.*").groupBy("part", "before", "k").agg(
        count(after).alias("kept"),
        count(there & ~after).alias("removed"),
        count(fails & ~there).alias("redundant"),
        count(fails & survives(F.lit(full) - own)).alias("unique_fails"),
        *[count(there & ~after & F.col(loss)).alias(loss) for loss in losses],
    )
    steps = docs.sparkSession.createDataFrame(_steps(names), "filter_order string, step int, filter string, before int, k int")
    rows = counted.join(F.broadcast(steps), ["before", "k"])  # one row for each step of each order of the filters
    total = rows.groupBy("part", "k").agg(F.sum("removed").alias("shapley"))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return rows.join(total, ["part", "k"]).select(*columns)


def audit_texts(docs: DataFrame, labels: DataFrame, keep: Keep) -> DataFrame:
    """``audit`` of five filters on ``docs`` (doc_id, lang, text), by language.

    The first four are ``text_failures``, the last removes later copies of a
    text. ``labels`` (doc_id, quality, toxic) mark the losses: good_lost has
    quality 1, toxic_lost has toxic 1.
    """
    conditions = text_failures()
    read = keep(
        docs.select(
            "doc_id",
            F.col("lang").alias("part"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
            *[condition.alias(name) for name, condition in conditions.items()],
        )
    )
    failing = {name: keep(read.where(name).select("doc_id")) for name in conditions}
    failing["E"] = keep(later_copies(read.select("doc_id", "digest"), keep))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good_lost"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic_lost"),
    )
    known = read.select("doc_id", "part").join(marks, "doc_id", "left")
    losses = ["good_lost", "toxic_lost"]
    return audit(known.fillna(False, losses), failing, losses, keep)

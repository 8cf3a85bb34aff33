"""Histories of changing values: reading them as of a date, and keeping them.

A history can hold one row per change, or one row per version with the time
from which and until which it held. Both are joined by key, so many changes of
one key never meet in one task with all rows of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.dates import timestamp_literal
from atelier.operators.keys import assign_ids

#: The bounds of a version: when it replaced another, and when it was replaced.
VALID_FROM, VALID_TO = "valid_from", "valid_to"


def date_ranges(changes: DataFrame, key: str, stamp: str, sequence: str, value: str) -> DataFrame:
    """(key, value, from_date, to_date): the value that held on each date from ``from_date`` to before ``to_date``.

    A change counts for the whole date of its stamp; of several on one date the
    last by ``stamp`` and ``sequence`` counts. The first value also holds before
    its date. from_date is NULL for it, to_date for the last.
    """
    day = F.to_date(stamp)
    daily = changes.groupBy(key, day.alias("_day")).agg(F.max(F.struct(stamp, sequence, value)).alias("_last"))
    later = Window.partitionBy(key).orderBy("_day")
    # The earliest of a key's rows holds before all others, also before a later one of its date.
    first = changes.groupBy(key).agg(F.min(F.struct(stamp, sequence, value)).alias("_first"))
    ranges = daily.select(key, F.col(f"_last.{value}").alias(value), F.col("_day").alias("from_date"), F.lead("_day").over(later).alias("to_date"))
    before = first.select(
        key, F.col(f"_first.{value}").alias(value), F.lit(None).cast("date").alias("from_date"), F.to_date(f"_first.{stamp}").alias("to_date")
    )
    return ranges.unionByName(before)


def holds_on(date: str) -> F.Column:
    """Whether a row of ``date_ranges`` holds on ``date``."""
    after = F.col("from_date").isNull() | (F.col(date) >= F.col("from_date"))
    return after & (F.col("to_date").isNull() | (F.col(date) < F.col("to_date")))


def merge_versions(
    current: DataFrame, candidates: DataFrame, key: list[str], value: str, id_col: str, run_ts, last_id: int
) -> DataFrame:
    """What becomes of the ``current`` versions of a history when ``candidates`` arrive.

    ``current`` has one row per id, with key, value and both bounds. A version
    ends at ``run_ts``, and another begins, if candidates have its key but none
    its value. The smallest new value counts, NULL last. Keys that no version
    has get one each, under new ids above ``last_id``. NULL key parts match
    nothing; candidates must have none. Offering the same candidates again
    changes nothing.
    """
    now = timestamp_literal(run_ts)
    known = candidates.groupBy(*key).agg(F.min(value).alias("_new"))
    brought = candidates.select(*key, value).distinct()
    same = [current[k] == brought[k] for k in key] + [current[value].eqNullSafe(brought[value])]
    stays = current.join(brought, same, "left_semi")
    others = current.join(brought, same, "left_anti").join(known.withColumn("_met", F.lit(True)), key, "left")
    row = [id_col, *key, value, VALID_FROM, VALID_TO]

    def version(new_value: F.Column, start: F.Column, end: F.Column) -> F.Column:
        return F.struct(*[id_col, *key], new_value.alias(value), start.alias(VALID_FROM), end.alias(VALID_TO))

    kept = version(F.col(value), F.col(VALID_FROM), F.col(VALID_TO))
    ended = version(F.col(value), F.col(VALID_FROM), now)
    begun = version(F.col("_new"), now, F.lit(None).cast("timestamp_ntz"))
    after = others.select(F.inline(F.when(F.col("_met"), F.array(ended, begun)).otherwise(F.array(kept))))
    fresh = known.join(current.select(*key), key, "left_anti").withColumnRenamed("_new", value)
    never = F.lit(None).cast("timestamp_ntz")
    added = assign_ids(fresh, id_col, key, last_id).withColumns({VALID_FROM: never, VALID_TO: never})
    return stays.select(*row).unionByName(after.select(*row)).unionByName(added.select(*row))

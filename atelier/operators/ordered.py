"""Exact order statistics of large columns, without sorting them.

A value is found digit by digit: counting the leading digits of all values
tells where the wanted one lies, and only values that begin so are counted by
their next digits. Each step groups by at most ``1 << BITS`` digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 12


def smallest(values: DataFrame, column: str, ranks: list[int]) -> list[int]:
    """The values of the given ranks, from 1, among the whole numbers in ``column``.

    NULLs don't count. ``values`` is read about six times for numbers that
    span a billion, so write it to storage first. Ranks must not exceed the
    number of values.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    found = [(low, rank) for rank in ranks]
    shift = max(0, (high - low).bit_length() if ranks else 0)
    while shift > 0:
        shift = max(0, shift - BITS)
        counts = _counts(values, F.col(column), sorted({start for start, _ in found}), shift)
        found = [_next(counts[start], start, rank, shift) for start, rank in found]
    return [value for value, _ in found]


def _counts(values: DataFrame, value: Column, starts: list[int], shift: int) -> dict[int, dict[int, int]]:
    """For each of ``starts``, how many values of its range have each next digit."""
    size = 1 << (shift + BITS)
    start = F.lit(None).cast("long")
    for s in starts:
        start = F.when((value >= s) & (value - s < size), F.lit(s).cast("long")).otherwise(start)
    digit = F.shiftright(value.cast("long") - F.col("start"), shift)
    rows = values.withColumn("start", start).where("start IS NOT NULL").groupBy("start", digit.alias("digit")).count()
    out: dict[int, dict[int, int]] = {s: {} for s in starts}
    for row in rows.collect():  # one row per digit
        out[row["start"]][row["digit"]] = row["count"]
    return out


def _next(counts: dict[int, int], start: int, rank: int, shift: int) -> tuple[int, int]:
    """Where the value of ``rank`` in the range from ``start`` lies, and its rank there."""
    for digit in sorted(counts):
        if rank <= counts[digit]:
            return start + (digit << shift), rank
        rank -= counts[digit]
    raise ValueError("there are fewer values than the rank")

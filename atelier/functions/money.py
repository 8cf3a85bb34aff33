"""Exact money arithmetic on decimals.

Prices are ``decimal(15,2)``. Sums stay decimal; rounding is half away from
zero, which is what Spark's ``round`` does on decimals. Means are computed
from integer cents so that a quotient is rounded exactly once, however many
orders a group holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps a tenth of every order's price.
COMMISSION_RATE = Decimal("0.1")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def commission(money, rate: Decimal = COMMISSION_RATE) -> Column:
    """Platform commission on a money total, rounded once to whole units.

    The rate is a decimal literal: a Python float would turn the product into
    a double.
    """
    return F.round(_col(money) * F.lit(rate), 0).cast("long")


def mean_money(total, count, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is a decimal with at most ``scale`` places. The quotient is
    taken on integer units of ``10**-scale`` with an explicit remainder, so
    it is exact for any group size; a decimal division first rounds to six
    places and would then round a second time. Totals may have 31 digits.
    """
    units = (_col(total) * F.lit(10**scale)).cast("decimal(31,0)")
    n = _col(count).cast("decimal(20,0)")
    remainder = units % n
    truncated = ((units - remainder) / n).cast("decimal(31,0)")
    away = F.when(F.abs(remainder) * 2 >= n, F.when(units < 0, -1).otherwise(1)).otherwise(0)
    rounded = truncated + away.cast("decimal(1,0)")
    return (rounded / F.lit(10**scale)).cast(f"decimal(38,{scale})")

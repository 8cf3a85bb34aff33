"""Order status counting.

Statuses are compared exactly: case and spaces matter, so 'Done' or
'in progress ' count as none of the known statuses. A NULL status matches
nothing, not even "not done".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four statuses of an order's life, in order.
KNOWN_STATUSES = ["created", "in progress", "delivery", "done"]
DONE = "done"


def count_status(status_col: str, value: str) -> Column:
    """Rows whose status equals ``value`` exactly."""
    return F.count_if(F.col(status_col) == F.lit(value))


def count_not_done(status_col: str) -> Column:
    """Rows with a non-NULL status other than 'done'."""
    return F.count_if(F.col(status_col) != F.lit(DONE))


def status_column_name(value: str) -> str:
    """Report column name for a status: 'in progress' -> count_order_in_progress."""
    return "count_order_" + value.replace(" ", "_")

"""Where customers lived: a history of addresses kept across loads.

The customer dimension holds only the latest address. This table keeps every
address as a version with the time from which and until which it held. Current
versions lie in one part of the table and ended ones in a part for the day on
which they ended, so a load reads and writes two parts and leaves the past alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import schemas
from atelier.operators.history import VALID_FROM, VALID_TO, merge_versions
from atelier.operators.keys import max_id
from atelier.plans.load import dimension_candidates
from atelier.sources.tables import PartedTable, WorkArea

_KEY = schemas.NATURAL_KEYS["d_customer"]
COLUMNS = ["customer_id", *_KEY, "customer_address", VALID_FROM, VALID_TO]
ADDRESS_HISTORY = T.StructType(
    [schemas.WAREHOUSE_SCHEMAS["d_customer"][c] for c in COLUMNS[:4]]
    + [T.StructField(c, T.TimestampNTZType()) for c in (VALID_FROM, VALID_TO)]
)
#: The part of current versions.
CURRENT = 0


def _part(ended: F.Column) -> F.Column:
    return F.coalesce(F.unix_date(ended.cast("date")), F.lit(CURRENT))


def history_table(spark: SparkSession, root: str) -> PartedTable:
    """The stored address history under ``root``."""
    return PartedTable(spark, f"{root.rstrip('/')}/customer_addresses", ADDRESS_HISTORY, _part(F.col(VALID_TO)), "day of end")


def start_history(table: PartedTable, d_customer: DataFrame) -> None:
    """Begin a history with the stored addresses, whose start is unknown."""
    never = F.lit(None).cast("timestamp_ntz")
    table.write(d_customer.withColumns({VALID_FROM: never, VALID_TO: never}))


def extend_history(spark: SparkSession, table: PartedTable, clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge the addresses of loadable staged rows into the history, and return all of it.

    New customers get the ids that a load of the same rows gives them.
    """
    today = (run_ts.date() - dt.date(1970, 1, 1)).days
    with WorkArea(spark, table.root) as work:
        candidates = work.keep(dimension_candidates(clean, "d_customer").select(*_KEY, "customer_address"))
        current = table.read(parts=[CURRENT])
        merged = merge_versions(
            current, candidates, _KEY, "customer_address", "customer_id", run_ts, max_id(current, "customer_id")
        )
        table.replace(merged.unionByName(table.read(parts=[today])), [CURRENT, today])
    return table.read()

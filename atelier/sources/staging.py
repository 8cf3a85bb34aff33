"""Staging a load batch: four source shapes to one order layout.

* Source 1 delivers one wide row per order.
* Source 2 splits craftsmen+products from orders+customers; they join on
  (product_id, craftsman_id).
* Source 3 splits orders+products, craftsmen and customers; orders join
  craftsmen on craftsman_id and customers on customer_id.
* The external source splits orders+products+craftsmen from customers; they
  join on customer_id.

Joins are inner, so order rows without a partner drop out, and a side row
that matches twice yields two rows. Values are taken unchanged; source ids
are kept. The union removes rows equal in all 19 columns (NULLs equal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions.keys import null_parts

ORDER_COLUMNS = [f.name for f in schemas.ORDER_FIELDS]
CRAFTSMAN_COLUMNS = [f.name for f in schemas.CRAFTSMAN_FIELDS]
PRODUCT_COLUMNS = [f.name for f in schemas.PRODUCT_FIELDS]
CUSTOMER_COLUMNS = [f.name for f in schemas.CUSTOMER_FIELDS]

# Names under which each source's conformed rows are reported.
SOURCE_NAMES = ["source1", "source2", "source3", "external"]

# Natural-key parts of the three dimensions, in the order they are reported.
NATURAL_KEY_PARTS = [
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "customer_name",
    "customer_email",
]


def _wide(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WIDE.fields])


def conform_wide(wide: DataFrame) -> DataFrame:
    """Source 1: already in the order layout."""
    return _wide(wide)


def conform_masters_products(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Source 2: orders+customers joined to craftsmen+products on both ids."""
    o = orders_customers.select(*ORDER_COLUMNS, "craftsman_id", "product_id", *CUSTOMER_COLUMNS)
    mp = masters_products.select(*CRAFTSMAN_COLUMNS, *PRODUCT_COLUMNS)
    return _wide(o.join(mp, ["product_id", "craftsman_id"], "inner"))


def conform_normalized(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Source 3: orders+products joined to craftsmen and to customers."""
    o = orders.select(*ORDER_COLUMNS, *PRODUCT_COLUMNS, "craftsman_id", "customer_id")
    return _wide(
        o.join(craftsmen.select(*CRAFTSMAN_COLUMNS), "craftsman_id", "inner").join(
            customers.select(*CUSTOMER_COLUMNS), "customer_id", "inner"
        )
    )


def conform_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External source: orders+products+craftsmen joined to its customers."""
    o = products_orders.select(*ORDER_COLUMNS, *CRAFTSMAN_COLUMNS, *PRODUCT_COLUMNS, "customer_id")
    return _wide(o.join(customers.select(*CUSTOMER_COLUMNS), "customer_id", "inner"))


def conformed_sources(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each source's rows in the order layout, before the union."""
    s = sources
    return {
        "source1": conform_wide(s["craft_market_wide"]),
        "source2": conform_masters_products(
            s["craft_market_masters_products"], s["craft_market_orders_customers"]
        ),
        "source3": conform_normalized(
            s["craft_market_orders"], s["craft_market_craftsmans"], s["craft_market_customers"]
        ),
        "external": conform_external(s["craft_products_orders"], s["external_customers"]),
    }


def union_distinct(parts: list[DataFrame]) -> DataFrame:
    """Union of conformed parts without repeated rows (NULLs compare equal)."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def stage_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """The staged batch: distinct 19-column order rows from all sources."""
    return union_distinct(list(conformed_sources(sources).values()))


def has_null_key(cols: list[str] = NATURAL_KEY_PARTS) -> F.Column:
    """True when any natural-key part is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def null_key_rejects(staged: DataFrame) -> DataFrame:
    """Staged rows that cannot load because a natural-key part is NULL."""
    return staged.where(has_null_key()).select(
        "order_id",
        "craftsman_id",
        "product_id",
        "customer_id",
        "order_created_date",
        null_parts(NATURAL_KEY_PARTS).alias("reason"),
    )


def loadable(staged: DataFrame) -> DataFrame:
    """Staged rows whose natural keys are complete."""
    return staged.where(~has_null_key())

"""The monthly customer report and its parts.

One row per customer and reporting month (the creation month of the
orders): what the customer spent, what the platform earned, how many orders
and at what mean price, the exact median days to completion, how the orders
stand by status, the month's leading product category and the customer's
leading craftsman over all months.

Every part aggregates narrow ``sale_lines`` first and joins the results on
their keys afterwards; customer attributes are joined last, once per row. The
whole report groups its lines by customer once: months and joins then need no
further shuffle. All narrow lines of one customer so meet in one task, which
sorts them and spills to disk if they are many.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import KNOWN_STATUSES, commission, count_not_done, count_status, mean_money
from atelier.functions.status import status_column_name
from atelier.operators.constraints import constraint_counts
from atelier.operators.topk import count_by, top_one
from atelier.plans.star import CUSTOMER_ATTRIBUTES, customers, sale_lines
from atelier.sources.tables import Warehouse

CUSTOMER_MONTH = ["customer_id", "report_period"]
STATUS_COLUMNS = [status_column_name(s) for s in KNOWN_STATUSES]


def _money_columns(
    total: str,
    n: str,
    money_name: str,
    money_type: str = "decimal(15,2)",
    mean_type: str = "decimal(10,2)",
):
    return [
        F.col(total).cast(money_type).alias(money_name),
        commission(total).alias("platform_money"),
        F.col(n).alias("count_order"),
        mean_money(total, n).cast(mean_type).alias("avg_price_order"),
    ]


def median_days(days_col: str = "completion_days", typed: bool = True) -> F.Column:
    """Exact median of non-NULL days (mean of the middle two), to 1 place."""
    return F.round(F.median(days_col), 1).cast("decimal(10,1)" if typed else "decimal(38,1)")


def leading_type(type_col: str) -> F.Column:
    """The most frequent type, marked so that NULL counts as a type and loses ties; see ``type_of_leading``.

    Ties between types go to the smallest, as in ``top_product_category``.
    """
    marked = F.coalesce(F.concat(F.lit("0"), F.col(type_col)), F.lit("1"))
    return F.mode(marked, True)


def type_of_leading(marked: str) -> F.Column:
    """The type that ``leading_type`` found, without its mark."""
    return F.when(F.col(marked) != "1", F.substring(marked, 2, 2**31 - 1))


def month_measures(
    lines: DataFrame, group: list[str] | None = None, typed: bool = True, extras: list[F.Column] | None = None
) -> DataFrame:
    """Money, counts, median and status counts per group (customer-month), and ``extras``."""
    group = group or CUSTOMER_MONTH
    return lines.groupBy(*group).agg(
        F.sum("product_price").alias("_money"),
        F.count(F.lit(1)).alias("_n"),
        median_days(typed=typed).alias("median_time_order_completed"),
        *[count_status("order_status", s).alias(c) for s, c in zip(KNOWN_STATUSES, STATUS_COLUMNS)],
        count_not_done("order_status").alias("count_order_not_done"),
        *(extras or []),
    )


def customer_month_money(lines: DataFrame) -> DataFrame:
    """Spend, commission, order count and mean price per customer and month."""
    return lines.groupBy(*CUSTOMER_MONTH).agg(
        F.sum("product_price").alias("_money"), F.count(F.lit(1)).alias("_n")
    ).select(*CUSTOMER_MONTH, *_money_columns("_money", "_n", "customer_money"))


def median_completion_days(lines: DataFrame) -> DataFrame:
    """Completed lines and exact median completion days per customer-month."""
    return lines.groupBy(*CUSTOMER_MONTH).agg(
        F.count("completion_days").alias("completed"),
        median_days().alias("median_time_order_completed"),
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """Per customer-month: the four known statuses, not-done, other and NULL."""
    known = F.col("order_status").isin(*KNOWN_STATUSES)
    return lines.groupBy(*CUSTOMER_MONTH).agg(
        *[count_status("order_status", s).alias(c) for s, c in zip(KNOWN_STATUSES, STATUS_COLUMNS)],
        count_not_done("order_status").alias("count_order_not_done"),
        F.count_if(F.col("order_status").isNotNull() & ~known).alias("count_other_status"),
        F.count_if(F.col("order_status").isNull()).alias("count_null_status"),
    )


def category_counts(lines: DataFrame) -> DataFrame:
    """Lines per customer, month and exact product type (NULL its own type)."""
    return count_by(lines, [*CUSTOMER_MONTH, "product_type"], "orders")


def top_product_category(lines: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """The product type with most lines per ``scope`` (default customer-month)."""
    scope = scope or CUSTOMER_MONTH
    counts = count_by(lines, [*scope, "product_type"], "orders")
    return top_one(counts, scope, "product_type", "orders", out_value="top_product_category")


def craftsman_counts(lines: DataFrame) -> DataFrame:
    """Lines and money per customer and craftsman over all months."""
    return lines.groupBy("customer_id", "craftsman_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("product_price").cast("decimal(15,2)").alias("money"),
    )


def top_craftsman(lines: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """The craftsman with most lines per ``scope`` (default: customer, all months).

    Ties go to the smallest numeric id; the id is returned as decimal text.
    """
    scope = scope or ["customer_id"]
    counts = count_by(lines, [*scope, "craftsman_id"], "orders")
    best = top_one(counts, scope, "craftsman_id", "orders")
    return best.select(
        *scope, F.col("craftsman_id").cast("string").alias("top_craftsman_id"), "orders"
    )


def assemble_report(lines: DataFrame, customer_rows: DataFrame, typed: bool = True) -> DataFrame:
    """Report rows (without id) from sale lines and customer attributes.

    ``customer_rows`` must have one row per customer_id; customers without a
    row there drop out, as their lines would in a line-level inner join.
    With ``typed=False`` money, mean and median keep wide decimal types so
    that values too large for the declared report types can be counted
    before a write (see ``REPORT_BOUNDS``) instead of failing inside it.
    """
    dated = lines.where(F.col("report_period").isNotNull()).repartition("customer_id")
    measures = month_measures(dated, typed=typed, extras=[leading_type("product_type").alias("_type")])
    craftsman = lines.groupBy("customer_id").agg(
        F.mode("craftsman_id", True).cast("string").alias("top_craftsman_id")
    )
    attrs = customer_rows.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return (
        measures.withColumn("top_product_category", type_of_leading("_type"))
        .join(craftsman, "customer_id")
        .join(attrs, "customer_id")
        .select(
            "customer_id",
            *CUSTOMER_ATTRIBUTES,
            *(
                _money_columns("_money", "_n", "customer_money")
                if typed
                else _money_columns("_money", "_n", "customer_money", "decimal(38,2)", "decimal(38,2)")
            ),
            "median_time_order_completed",
            "top_product_category",
            "top_craftsman_id",
            *STATUS_COLUMNS,
            "count_order_not_done",
            "report_period",
        )
    )


# Values that do not fit the declared report types (name: column, limit,
# compare absolute value).
REPORT_BOUNDS = {
    "overflow_money": ("customer_money", Decimal(10) ** 13, False),
    "overflow_avg": ("avg_price_order", Decimal(10) ** 8, False),
    "overflow_median": ("median_time_order_completed", Decimal(10) ** 9, True),
}
REPORT_REQUIRED = [c for c in schemas.REPORT_VALUE_COLUMNS if c != "median_time_order_completed"]


def report_constraint_counts(rows: DataFrame, extras=None) -> dict[str, int]:
    """Violations of the declared report constraints, per check.

    ``extras`` are further totals computed in the same job (see
    ``constraint_counts``).
    """
    return constraint_counts(rows, REPORT_REQUIRED, schemas.REPORT_KEY, REPORT_BOUNDS, extras)


def cast_to_report_schema(rows: DataFrame, with_id: bool = True) -> DataFrame:
    """Cast report rows to the declared column types (overflow is an error)."""
    fields = schemas.REPORT.fields if with_id else schemas.REPORT.fields[1:]
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def customer_report(wh: Warehouse) -> DataFrame:
    """The monthly customer report over the whole warehouse (no id column)."""
    return assemble_report(sale_lines(wh), customers(wh))


def one_row_per_customer(report: DataFrame) -> DataFrame:
    """Each customer's latest month of the report ('yyyy-MM' sorts by time)."""
    cols = report.columns
    latest = F.max_by(F.struct(*cols), "report_period").alias("row")
    return report.groupBy("customer_id").agg(latest).select(*[F.col(f"row.{c}") for c in cols])


def sort_by_period(report: DataFrame) -> DataFrame:
    """Report rows in ascending reporting month, for read-out."""
    return report.orderBy("report_period", "customer_id")


def average_customer_age(lines_with_age: DataFrame, group: list[str]) -> DataFrame:
    """Mean age over lines per group, lines with NULL age left out."""
    return lines_with_age.groupBy(*group).agg(
        F.avg(F.col("age_years").cast("double")).alias("avg_age"),
        F.count("age_years").alias("lines"),
    )


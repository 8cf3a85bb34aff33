"""Incremental refresh of the monthly customer report.

The refresh keeps a high-water mark in a load log. A line is *changed* when
any of its four load stamps (fact, craftsman, customer, product) is strictly
after the mark. The unit of recomputation is the customer: one new order can
change the leading craftsman on all of a customer's months, so every
customer with a changed line is recomputed from full history. Customers
without changes keep their rows untouched, ids included.

Finding affected customers does not start from the full star join. Four
narrow probes, each with a filter Spark pushes into the Parquet scan,
propose candidates: facts stamped after the mark, and facts of craftsmen,
products or customers stamped after it. Only the candidates' facts are
joined and aggregated, and the exact changed-line test runs on those.

The report is stored in buckets of customers. A refresh writes new files for the
buckets that hold recomputed customers and leaves the others' as they are.

Write order: the new report version is validated and committed first, the
log row last. A stop between the two leaves the old mark in place, and the
rerun recomputes the same customers and converges to the same report,
since a row matched on (customer_id, report_period) keeps its id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions.dates import timestamp_literal
from atelier.operators.constraints import require_no_violations
from atelier.operators.keys import assign_ids, max_id
from atelier.plans.report import (
    assemble_report,
    cast_to_report_schema,
    report_constraint_counts,
)
from atelier.plans.star import customers, order_lines, sale_lines
from atelier.session import checkpoint_root
from atelier.sources.tables import PartedTable, VersionedTable, Warehouse, WorkArea, small_table

# The mark of an empty log: before any data, so the first refresh is a full build.
FLOOR_MARK = dt.date(1900, 1, 1)


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _ts(value) -> F.Column:
    return timestamp_literal(_as_datetime(value))


#: Buckets of customers that a stored report is written in. Give more as it
#: grows, so that a bucket stays small enough for one task to write.
REPORT_BUCKETS = 16


def report_bucket(buckets: int) -> F.Column:
    """The bucket of a report row; it depends on the customer alone."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("long")


@dataclass
class ReportState:
    """The stored report, in buckets of customers, and its load log."""

    report: PartedTable
    log: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str, buckets: int = REPORT_BUCKETS) -> "ReportState":
        """The report under ``root``; a stored one keeps the number of buckets it began with."""
        root = root.rstrip("/")
        scheme = f"customer_id in {buckets} buckets"
        return cls(
            PartedTable(spark, f"{root}/customer_report_datamart", schemas.REPORT, report_bucket(buckets), scheme,
                order=["customer_id"]),
            VersionedTable(spark, f"{root}/load_dates_customer_report_datamart", schemas.LOAD_LOG),
        )

    def reset(self) -> None:
        """Recreate both tables empty; the next refresh is a full build."""
        self.report.reset()
        self.log.reset()


def read_mark(log: DataFrame) -> dt.datetime:
    """The latest logged mark (midnight of its date), or the floor mark."""
    latest = log.agg(F.max("load_dttm")).first()[0]
    return _as_datetime(latest or FLOOR_MARK)


def ids_by_customer(report: DataFrame) -> DataFrame:
    """Per customer, the months and ids of its report rows: customer_id, _ids."""
    return report.groupBy("customer_id").agg(F.collect_list(F.struct("report_period", "id")).alias("_ids"))


def id_of_month(copy: F.Column) -> F.Column:
    """The id in ``_ids`` of a row's month; ``copy`` counts from 0 where a month has several."""
    month = F.col("report_period")
    return F.get(F.filter("_ids", lambda row: row["report_period"] == month), copy)["id"]


def number_report_rows(rows: DataFrame, start: int, total: int | None = None) -> DataFrame:
    """Give report rows stable ids above ``start``.

    Only the keys are put in the order of the ids. Whole rows stay together
    by customer, where repeated names and addresses take little space.
    """
    ids = assign_ids(rows.select(*schemas.REPORT_KEY), "id", schemas.REPORT_KEY, start, total=total)
    same_month = Window.partitionBy(*schemas.REPORT_KEY).orderBy(F.lit(0))
    copies = rows.repartition("customer_id").withColumn("_copy", F.row_number().over(same_month) - 1)
    found = copies.join(ids_by_customer(ids), "customer_id")
    return found.withColumn("id", id_of_month(F.col("_copy"))).drop("_ids", "_copy")


def line_changed(mark) -> F.Column:
    """Any of a full order line's four stamps is strictly after ``mark``."""
    m = _ts(mark)
    return (
        (F.col("order_load_dttm") > m)
        | (F.col("craftsman_load_dttm") > m)
        | (F.col("customer_load_dttm") > m)
        | (F.col("product_load_dttm") > m)
    )


def candidate_customers(wh: Warehouse, mark) -> DataFrame:
    """Customers that may have a changed line (a superset; distinct ids)."""
    m = _ts(mark)
    facts = wh.f_order.select("customer_id", "craftsman_id", "product_id", "load_dttm")
    by_fact = facts.where(F.col("load_dttm") > m).select("customer_id")
    changed_craftsmen = wh.d_craftsman.where(F.col("load_dttm") > m).select("craftsman_id")
    changed_products = wh.d_product.where(F.col("load_dttm") > m).select("product_id")
    by_craftsman = facts.join(changed_craftsmen, "craftsman_id", "left_semi").select("customer_id")
    by_product = facts.join(changed_products, "product_id", "left_semi").select("customer_id")
    by_customer = wh.d_customer.where(F.col("load_dttm") > m).select("customer_id")
    return by_fact.unionByName(by_craftsman).unionByName(by_product).unionByName(by_customer).distinct()


def history_lines(wh: Warehouse, customer_ids: DataFrame | None) -> DataFrame:
    """Sale lines of the given customers (all customers when None)."""
    if customer_ids is None:
        return sale_lines(wh)
    return sale_lines(wh, wh.f_order.join(customer_ids, "customer_id", "left_semi"))


def customer_changes(lines: DataFrame, wh: Warehouse, mark) -> DataFrame:
    """Per customer with lines: what changed since ``mark``.

    Columns: customer_id, all_lines, changed_lines, reported (a line with all
    four stamps at or before the mark exists), periods, and the latest
    craftsman, product and customer stamps among changed lines.
    """
    m = _ts(mark)
    line_chg = (
        (F.col("order_load_dttm") > m)
        | (F.col("craftsman_load_dttm") > m)
        | (F.col("product_load_dttm") > m)
    )
    # A customer has few periods, so their set is small and is combined map-side.
    undated = F.max(F.col("report_period").isNull().cast("int"))
    per = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all_lines"),
        F.count_if(line_chg).alias("_chg"),
        (F.size(F.collect_set("report_period")) + undated).cast("long").alias("periods"),
        F.max("craftsman_load_dttm").alias("_c_all"),
        F.max("product_load_dttm").alias("_p_all"),
        F.max(F.when(line_chg, F.col("craftsman_load_dttm"))).alias("_c_chg"),
        F.max(F.when(line_chg, F.col("product_load_dttm"))).alias("_p_chg"),
    )
    stamps = customers(wh).select("customer_id", "customer_load_dttm")
    joined = per.join(stamps, "customer_id")
    cust_chg = F.col("customer_load_dttm") > m
    changed_lines = F.when(cust_chg, F.col("all_lines")).otherwise(F.col("_chg"))
    return joined.select(
        "customer_id",
        "all_lines",
        changed_lines.alias("changed_lines"),
        ((~cust_chg) & (F.col("all_lines") > F.col("_chg"))).alias("reported"),
        "periods",
        F.when(cust_chg, F.col("_c_all")).otherwise(F.col("_c_chg")).alias("craftsman_load_dttm"),
        F.when(cust_chg, F.col("_p_all")).otherwise(F.col("_p_chg")).alias("product_load_dttm"),
        F.when(changed_lines > 0, F.col("customer_load_dttm")).alias("customer_load_dttm"),
    )


def next_mark(changes: DataFrame, now) -> dt.date:
    """The mark to log: the date of the latest dimension stamp among changed lines.

    Each of the three dimension maxima is taken as ``now`` when no line
    changed; the fact stamp is not used.
    """
    n = _ts(now)
    row = (
        changes.where(F.col("changed_lines") > 0)
        .agg(
            F.greatest(
                F.coalesce(F.max("craftsman_load_dttm"), n),
                F.coalesce(F.max("customer_load_dttm"), n),
                F.coalesce(F.max("product_load_dttm"), n),
            )
            .cast("date")
            .alias("mark")
        )
        .first()
    )
    return row["mark"]


def delta_lines(wh: Warehouse, mark, prior: DataFrame) -> DataFrame:
    """Changed order lines, flagged by whether their customer is reported.

    ``exist_customer_id`` is the customer_id when ``prior`` holds a row for
    the customer (any month), else NULL; one row per changed line.
    """
    cands = candidate_customers(wh, mark)
    facts = wh.f_order.join(cands, "customer_id", "left_semi")
    lines = order_lines(Warehouse(facts, wh.d_craftsman, wh.d_customer, wh.d_product))
    reported = prior.select(F.col("customer_id").alias("exist_customer_id")).distinct()
    return (
        lines.where(line_changed(mark))
        .join(reported, F.col("customer_id") == F.col("exist_customer_id"), "left")
        .select(
            "customer_id", "order_id", "craftsman_id", "product_id", "report_period", "exist_customer_id"
        )
    )


@dataclass
class RecomputedCustomers:
    """Report rows of the customers a refresh must recompute."""

    changes: DataFrame
    rows: DataFrame

    def new_customers(self, prior: DataFrame) -> DataFrame:
        return self.rows.join(prior.select("customer_id"), "customer_id", "left_anti")

    def reported_customers(self, prior: DataFrame) -> DataFrame:
        return self.rows.join(prior.select("customer_id"), "customer_id", "left_semi")


def recompute_affected(
    wh: Warehouse, mark, full: bool = False, typed: bool = True, keep=None
) -> RecomputedCustomers:
    """Report rows, from full history, of every customer with a changed line.

    ``keep`` (DataFrame -> DataFrame) materialises the candidates' narrow
    lines once; the change summary and the report aggregates then all read
    them instead of repeating the star join.
    """
    lines = history_lines(wh, None if full else candidate_customers(wh, mark))
    if keep is not None:
        lines = keep(lines)
    changes = customer_changes(lines, wh, mark)
    affected = changes.where(F.col("changed_lines") > 0).select("customer_id")
    rows = assemble_report(lines, customers(wh), typed=typed).join(affected, "customer_id", "left_semi")
    return RecomputedCustomers(changes, rows)


@dataclass
class RefreshResult:
    """What a refresh did; ``rewritten`` are the buckets whose files it replaced."""

    report: DataFrame
    log: DataFrame
    mark: dt.datetime
    next_mark: dt.date
    report_version: int
    rewritten: list[int]


# Columns that only the refresh needs: a customer's latest stamps among changed lines.
_CHANGES = {
    "_craftsman": "craftsman_load_dttm",
    "_customer": "customer_load_dttm",
    "_product": "product_load_dttm",
}


def refresh_report(
    spark: SparkSession,
    wh: Warehouse,
    state: ReportState,
    now,
    log_after_report: bool = True,
) -> RefreshResult:
    """Bring the stored report up to date with ``wh`` and log the new mark.

    Only buckets with recomputed customers get new files. There, rows of
    unaffected customers are kept as stored. Recomputed rows that
    match a stored row on (customer_id, report_period) keep its id; others
    get new ids above the largest stored id. Recomputed rows are checked
    against the declared constraints before anything is replaced; a violation
    leaves report and log as they were. ``log_after_report=False`` stops
    after the report is committed, as an interrupted run would.
    """
    checkpoint_root(spark)
    log = state.log.read()
    logged = log.agg(F.max("load_dttm").alias("mark"), F.max("id").alias("max_id")).first()
    mark = _as_datetime(logged["mark"] or FLOOR_MARK)
    stored = state.report.folders()
    if not stored:
        mark = _as_datetime(FLOOR_MARK)  # an emptied report is built anew, whatever the log says
    full = mark == _as_datetime(FLOOR_MARK)

    with WorkArea(spark, state.report.root, collect_garbage=False) as work:
        lines = history_lines(wh, None if full else candidate_customers(wh, mark))
        lines = work.keep(lines.drop("order_id", "product_id", "order_created_date"), "lines")
        # Report rows of every candidate customer, carrying the customer's change
        # summary, written once: the affected rows, the affected customers and
        # the next mark are all read from this one result.
        changes = customer_changes(lines, wh, mark).select(
            "customer_id", "changed_lines", *[F.col(c).alias(name) for name, c in _CHANGES.items()]
        )
        rows = assemble_report(lines, customers(wh), typed=False).join(changes, "customer_id")
        if stored:
            prior = state.report.read(parts=None if full else state.report.parts_of(lines))
            # Joined by customer, as the rows already lie together by customer.
            rows = rows.join(ids_by_customer(prior), "customer_id", "left")
            rows = rows.withColumn("id", id_of_month(F.lit(0))).drop("_ids")
        else:
            rows = rows.withColumn("id", F.lit(None).cast("long"))
        changed = work.keep(rows, "recomputed").where(F.col("changed_lines") > 0)

        # Kept rows passed these checks when they were written and belong to
        # other customers than the recomputed rows, so checking the recomputed
        # rows checks the whole new version. The same job counts the rows that
        # need new ids and finds the buckets and the stamps for the next mark.
        checked = report_constraint_counts(
            changed,
            extras={
                "_new_rows": ("sum", F.col("id").isNull().cast("long")),
                **{name: ("max", F.col(name)) for name in _CHANGES},
            },
        )
        stamps = [checked.pop(name) for name in _CHANGES]
        new_rows = int(checked.pop("_new_rows") or 0)
        require_no_violations(checked)

        version, rewritten = state.report.current_version(), []
        if full or stamps[0] is not None:
            replaced = sorted(stored) if full else state.report.parts_of(changed)
            last_id = max_id(state.report.read(), "id") if stored and new_rows else 0
            candidate = merge_report_rows(
                state.report.read(parts=replaced),
                changed.drop("changed_lines", *_CHANGES),
                changed.select("customer_id").distinct(),
                last_id,
                new_rows,
            )
            version = state.report.replace(cast_to_report_schema(candidate), replaced)
            rewritten = sorted(state.report.folders()) if full else replaced

    new_mark = max(s or _as_datetime(now) for s in stamps).date()
    if log_after_report:
        append_log_entry(spark, state, log, new_mark, int(logged["max_id"] or 0))
    return RefreshResult(state.report.read(), state.log.read(), mark, new_mark, version, rewritten)


def merge_report_rows(
    prior: DataFrame,
    recomputed: DataFrame,
    affected: DataFrame,
    max_existing_id: int,
    new_rows: int | None = None,
) -> DataFrame:
    """The new rows of the report's replaced buckets: untouched, updated and inserted ones.

    ``recomputed`` holds the affected customers' rows with the id of the
    stored row they match on (customer_id, report_period), or NULL. Matched
    rows are updates and keep the id; the rest are inserts and get stable
    ids above ``max_existing_id``. Stored rows of unaffected customers stay.
    """
    inserts = number_report_rows(recomputed.where(F.col("id").isNull()).drop("id"), max_existing_id, new_rows)
    updates = recomputed.where(F.col("id").isNotNull())
    untouched = prior.join(affected, "customer_id", "left_anti")
    return untouched.unionByName(updates).unionByName(inserts)


def append_log_entry(
    spark: SparkSession, state: ReportState, log: DataFrame, mark: dt.date, last_id: int | None = None
) -> None:
    """Append exactly one row, the reached mark, to the load log."""
    last_id = max_id(log, "id") if last_id is None else last_id
    entry = small_table(spark, [(last_id + 1, mark)], schemas.LOAD_LOG)
    state.log.write(log.unionByName(entry).coalesce(1))


def build_report_full(spark: SparkSession, wh: Warehouse, state: ReportState, now) -> RefreshResult:
    """Reset report and log, then refresh: a full build from the warehouse."""
    state.reset()
    return refresh_report(spark, wh, state, now)


def classify_report_changes(prior: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Each refreshed row as 'inserted', 'updated' or 'unchanged' against ``prior``.

    'updated' means some value other than the id differs, NULL-safe; rows
    recomputed to the same values are 'unchanged'.
    """
    values = [c for c in schemas.REPORT_VALUE_COLUMNS if c not in schemas.REPORT_KEY]
    old = prior.select(
        *schemas.REPORT_KEY, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_had")
    )
    joined = refreshed.join(old, schemas.REPORT_KEY, "left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (
        F.when(F.col("_had").isNull(), F.lit("inserted"))
        .when(~same, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*schemas.REPORT_KEY, change.alias("change"))

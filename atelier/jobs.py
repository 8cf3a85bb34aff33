"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

``data_dir`` holds one Parquet table per name: the eight source tables of
the next load batch and the four warehouse tables (``f_order``,
``d_craftsman``, ``d_customer``, ``d_product``). Every job reads what it
needs from there and returns a DataFrame; jobs that write tables (loads,
report refreshes, streams) write them under a fresh folder inside the
session's ``spark.checkpoint.dir`` unless given ``out_dir``, and return what
they wrote.

Clock parameters (run times, marks, "as of" days) are explicit keyword
arguments; their defaults are the reporting calendar of the current batch
(loads of 2025-02-01, mark 2024-12-01, ages as of 2025-01-01).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier import schemas
from atelier.functions import completion_days, report_period
from atelier.functions.dates import month_start
from atelier.operators import sketches
from atelier.operators.constraints import counts_frame
from atelier.operators.merge import merge_dimension
from atelier.plans import address_history, analytics, categories, quality
from atelier.plans import forecast as forecast_plan
from atelier.plans import load as load_plan
from atelier.plans import model as model_plan
from atelier.plans import refresh as refresh_plan
from atelier.plans import order_consolidation, people, repeat_purchase
from atelier.plans import report as report_plan
from atelier.plans.star import customer_lines, sale_lines
from atelier.plans.star import order_lines as star_order_lines
from atelier.session import scratch_path
from atelier.sources import staging
from atelier.sources.tables import VersionedTable, WorkArea, read_sources, read_table, read_warehouse
from atelier.sources.validation import validate_sources as validate_plan
from atelier.streaming import jobs as stream_jobs

LOAD_TIME = "2025-02-01 02:00:00"
NEXT_LOAD_TIME = "2025-02-02 02:00:00"
REFRESH_TIME = "2025-02-01 03:00:00"
NEXT_REFRESH_TIME = "2025-02-02 03:00:00"
MARK = "2024-12-01 00:00:00"
AS_OF = "2025-01-01"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def _ts(value) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


# ---------------------------------------------------------------- report --


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with its customer, product and craftsman, days and period."""
    return star_order_lines(read_warehouse(spark, data_dir))


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly customer report over the whole warehouse."""
    return report_plan.customer_report(read_warehouse(spark, data_dir))


def _lines(spark, data_dir):
    return customer_lines(read_warehouse(spark, data_dir))


def customer_month_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, commission, orders and mean price per customer and month."""
    return report_plan.customer_month_money(_lines(spark, data_dir))


def median_completion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median completion days per customer and month."""
    return report_plan.median_completion_days(_lines(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts by status per customer and month."""
    return report_plan.status_counts(_lines(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer, month and product type."""
    return report_plan.category_counts(_lines(spark, data_dir))


def top_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading product type per customer and month."""
    return report_plan.top_product_category(_lines(spark, data_dir))


def craftsman_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and money per customer and craftsman over all months."""
    return report_plan.craftsman_counts(_lines(spark, data_dir))


def top_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's leading craftsman over all months."""
    return report_plan.top_craftsman(_lines(spark, data_dir))


def report_one_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest report row."""
    return report_plan.one_row_per_customer(customer_report(spark, data_dir))


def check_report_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the declared report constraints, per check."""
    wh = read_warehouse(spark, data_dir)
    rows = report_plan.assemble_report(
        sale_lines(wh), report_plan.customers(wh), typed=False
    )
    return counts_frame(spark, report_plan.report_constraint_counts(rows))


# ------------------------------------------------------------- analytics --


def craftsman_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly seller report per craftsman and month."""
    return analytics.craftsman_report(read_warehouse(spark, data_dir))


def platform_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace totals per month."""
    return analytics.platform_revenue_by_month(read_warehouse(spark, data_dir))


def product_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and share per product type and month."""
    return analytics.product_type_monthly(read_warehouse(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the report's totals against the star join's."""
    wh = read_warehouse(spark, data_dir)
    return analytics.report_reconciliation(wh, report_plan.customer_report(wh))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and spend by first-order month."""
    return analytics.customer_cohorts(read_warehouse(spark, data_dir))


def top_craftsmen_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten craftsmen with most orders."""
    return analytics.top_craftsmen_overall(read_warehouse(spark, data_dir))


def completion_time_by_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion-time statistics of done orders per craftsman."""
    return analytics.completion_time_by_craftsman(read_warehouse(spark, data_dir))


def completion_sla_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of done orders completed within 7, 14 and 30 days per month."""
    return analytics.completion_sla_by_month(read_warehouse(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals per customer."""
    return analytics.customer_lifetime_value(read_warehouse(spark, data_dir))


def top_products_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most ordered products per type and month."""
    return analytics.top_products_by_type_month(read_warehouse(spark, data_dir))


def customer_age(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each customer's age in completed years on ``as_of``."""
    return analytics.customer_age(read_warehouse(spark, data_dir), dt.date.fromisoformat(as_of))


def avg_customer_age(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Average buyer age per month, weighted by orders."""
    return analytics.avg_customer_age(read_warehouse(spark, data_dir), dt.date.fromisoformat(as_of))


def stale_open_orders(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open orders created more than 30 days before ``as_of``."""
    return analytics.stale_open_orders(read_warehouse(spark, data_dir), dt.date.fromisoformat(as_of))


# --------------------------------------------------------------- quality --


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts missing a dimension row, with what is missing."""
    return quality.orphan_facts(read_warehouse(spark, data_dir))


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys shared by several orders."""
    return quality.duplicate_fact_keys(read_warehouse(spark, data_dir))


def email_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers stored under emails differing only in case or spaces."""
    return quality.email_variants(read_warehouse(spark, data_dir))


def late_orders(spark: SparkSession, data_dir: str, mark=MARK) -> DataFrame:
    """Orders loaded after ``mark`` into already reported months."""
    return quality.late_orders(read_warehouse(spark, data_dir), _ts(mark))


def dimension_changes_since(spark: SparkSession, data_dir: str, mark=MARK) -> DataFrame:
    """Rows per warehouse table stamped after ``mark``."""
    return quality.dimension_changes_since(read_warehouse(spark, data_dir), _ts(mark))


# ------------------------------------------------------ change detection --


def affected_customers(spark: SparkSession, data_dir: str, mark=MARK) -> DataFrame:
    """Customers with a line changed after ``mark``, new or already reported."""
    wh = read_warehouse(spark, data_dir)
    lines = refresh_plan.history_lines(wh, refresh_plan.candidate_customers(wh, _ts(mark)))
    changes = refresh_plan.customer_changes(lines, wh, _ts(mark))
    return changes.where(F.col("changed_lines") > 0).select(
        "customer_id",
        (~F.col("reported")).alias("is_new"),
        "changed_lines",
        "all_lines",
        "periods",
    )


def _candidate_order_lines(wh, mark):
    facts = wh.f_order.join(refresh_plan.candidate_customers(wh, mark), "customer_id", "left_semi")
    lines = star_order_lines(refresh_plan.Warehouse(facts, wh.d_craftsman, wh.d_customer, wh.d_product))
    return lines.withColumn("changed", refresh_plan.line_changed(mark))


def affected_customer_history(spark: SparkSession, data_dir: str, mark=MARK) -> DataFrame:
    """Every line of every customer with a line changed after ``mark``."""
    wh = read_warehouse(spark, data_dir)
    lines = _candidate_order_lines(wh, _ts(mark))
    touched = lines.groupBy("customer_id").agg(F.max(F.col("changed").cast("int")).alias("_any"))
    touched = touched.where(F.col("_any") == 1).select("customer_id")
    return lines.join(touched, "customer_id", "left_semi").select(
        "order_id", "customer_id", "report_period", "changed"
    )


def affected_report_periods(spark: SparkSession, data_dir: str, mark=MARK) -> DataFrame:
    """Customer-months with changed lines, and whether they are reported."""
    wh = read_warehouse(spark, data_dir)
    lines = _candidate_order_lines(wh, _ts(mark))
    return (
        lines.groupBy("customer_id", "report_period")
        .agg(
            F.count_if("changed").alias("changed_lines"),
            (F.count_if(~F.col("changed")) > 0).alias("reported"),
        )
        .where(F.col("changed_lines") > 0)
    )


# ---------------------------------------------------------------- staging --


def _staged(spark, data_dir):
    return staging.stage_sources(read_sources(spark, data_dir))


def stage_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the batch into distinct 19-column order rows, kept as a table."""
    table = VersionedTable(spark, f"{_out(spark, out_dir, 'staged')}/staged", schemas.WIDE)
    table.write(_staged(spark, data_dir))
    return table.read()


def validate_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing rows per source table and check; failing rows quarantined."""
    return validate_plan(spark, read_sources(spark, data_dir), _out(spark, out_dir, "quarantine"))


def null_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with a NULL natural-key part, with the reason."""
    return staging.null_key_rejects(_staged(spark, data_dir))


def check_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys several distinct candidates would merge into."""
    return load_plan.merge_conflicts(staging.loadable(_staged(spark, data_dir)))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per combination of sources they arrive through."""
    return quality.source_overlap(read_sources(spark, data_dir))


def staged_fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order identities sent more than once in the batch."""
    return quality.staged_fact_key_collisions(staging.loadable(_staged(spark, data_dir)))


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products known under another price."""
    wh = read_warehouse(spark, data_dir)
    return quality.price_restatements(staging.loadable(_staged(spark, data_dir)), wh.d_product)


def customer_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customers whose address or birthday the batch changes."""
    wh = read_warehouse(spark, data_dir)
    return quality.customer_attribute_changes(staging.loadable(_staged(spark, data_dir)), wh.d_customer)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of all customer natural keys, stored and new."""
    wh = read_warehouse(spark, data_dir)
    return quality.customer_keys(wh.d_customer, staging.loadable(_staged(spark, data_dir)))


# ------------------------------------------------------------------ loads --


def _upsert_dimension(spark, data_dir, dim, run_ts, out_dir):
    wh = read_warehouse(spark, data_dir)
    root = _out(spark, out_dir, "upsert")
    work = WorkArea(spark, root)
    clean = staging.loadable(_staged(spark, data_dir))
    result = merge_dimension(
        getattr(wh, dim),
        load_plan.dimension_candidates(clean, dim),
        schemas.NATURAL_KEYS[dim],
        schemas.DIMENSION_ATTRIBUTES[dim],
        schemas.DIMENSION_IDS[dim],
        _ts(run_ts),
        checkpoint=lambda df: work.keep(df, f"new-{dim}"),
    )
    table = VersionedTable(spark, f"{root}/{dim}", schemas.WAREHOUSE_SCHEMAS[dim])
    table.write(result.table)
    work.clear()
    return table.read()


def upsert_craftsman(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Merge the batch's craftsmen into d_craftsman and return the result."""
    return _upsert_dimension(spark, data_dir, "d_craftsman", run_ts, out_dir)


def upsert_product(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Merge the batch's products into d_product and return the result."""
    return _upsert_dimension(spark, data_dir, "d_product", run_ts, out_dir)


def upsert_customer(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Merge the batch's customers into d_customer and return the result."""
    return _upsert_dimension(spark, data_dir, "d_customer", run_ts, out_dir)


def _load(spark, data_dir, run_ts, out_dir, warehouse=None):
    return load_plan.load_warehouse(
        spark,
        read_sources(spark, data_dir),
        warehouse or read_warehouse(spark, data_dir),
        _out(spark, out_dir, "load"),
        _ts(run_ts),
    )


def load_warehouse(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Load the batch into the star; return per-table load counts."""
    return _load(spark, data_dir, run_ts, out_dir).summary


def upsert_order_fact(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Load the batch and return the merged fact by natural keys."""
    loaded = _load(spark, data_dir, run_ts, out_dir)
    return load_plan.fact_with_natural_keys(loaded.warehouse)


def load_dimension_history(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Every customer's addresses with the time they held, after the batch; continues a history in ``out_dir``."""
    table = address_history.history_table(spark, _out(spark, out_dir, "addresses"))
    if not table.exists():
        address_history.start_history(table, read_warehouse(spark, data_dir).d_customer)
    return address_history.extend_history(spark, table, staging.loadable(_staged(spark, data_dir)), _ts(run_ts))


def status_transitions(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """How the batch moves stored orders between statuses."""
    wh = read_warehouse(spark, data_dir)
    loaded = _load(spark, data_dir, run_ts, out_dir, warehouse=wh)
    dims = {d: loaded.warehouse.tables()[d] for d in ("d_craftsman", "d_product", "d_customer")}
    candidates = load_plan.fact_candidates(staging.loadable(loaded.staged), dims)
    return quality.status_transitions(wh.f_order, candidates)


def repeat_load_warehouse(
    spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, rerun_ts=NEXT_LOAD_TIME, out_dir=None
) -> DataFrame:
    """Load the batch twice; return the second load's counts."""
    root = _out(spark, out_dir, "load")
    first = _load(spark, data_dir, run_ts, root)
    return _load(spark, data_dir, rerun_ts, f"{root}/again", warehouse=first.warehouse).summary


# ---------------------------------------------------------------- refresh --


def build_report_full(spark: SparkSession, data_dir: str, now=REFRESH_TIME, out_dir=None) -> DataFrame:
    """Reset report and log, build the whole report, log the mark."""
    state = refresh_plan.ReportState.at(spark, _out(spark, out_dir, "report"))
    return refresh_plan.build_report_full(spark, read_warehouse(spark, data_dir), state, _ts(now)).report


def repeat_refresh(
    spark: SparkSession, data_dir: str, now=REFRESH_TIME, again=NEXT_REFRESH_TIME, out_dir=None
) -> DataFrame:
    """Full build, then a second refresh right after; the report is unchanged."""
    state = refresh_plan.ReportState.at(spark, _out(spark, out_dir, "report"))
    wh = read_warehouse(spark, data_dir)
    refresh_plan.build_report_full(spark, wh, state, _ts(now))
    return refresh_plan.refresh_report(spark, wh, state, _ts(again)).report


# ------------------------------------------------------------ estimation --


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and an HLL estimate of distinct customers per creation month."""
    f = read_warehouse(spark, data_dir).f_order
    return f.groupBy(report_period("order_created_date").alias("report_period")).agg(
        F.count(F.lit(1)).alias("orders"),
        sketches.distinct_estimate("customer_id").alias("customers_estimate"),
    )


def approx_median_completion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation month, completed orders and an approximate median of days."""
    f = read_warehouse(spark, data_dir).f_order
    days = completion_days("order_completion_date", "order_created_date")
    return (
        f.select(report_period("order_created_date").alias("report_period"), days.alias("days"))
        .where(F.col("days").isNotNull())
        .groupBy("report_period")
        .agg(
            F.count(F.lit(1)).alias("completed"),
            sketches.median_estimate("days").cast("int").alias("median_estimate"),
        )
    )


def approx_top_craftsmen(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Craftsmen holding at least ``min_share`` of all orders, estimated counts."""
    f = read_warehouse(spark, data_dir).f_order
    return sketches.heavy_hitters(f, "craftsman_id", min_share).select(
        "craftsman_id", F.col("estimate").alias("orders_estimate")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Customer rows grouped into people by email spelling and name+birthday."""
    work = WorkArea(spark, _out(spark, out_dir, "clusters"))
    clusters = quality.customer_identity_clusters(read_warehouse(spark, data_dir).d_customer, work)
    return work.keep(clusters, "clusters")


def completion_days_model(spark: SparkSession, data_dir: str, split_date: str = "2024-07-01") -> DataFrame:
    """Predicted completion days of done orders created from ``split_date`` on."""
    return model_plan.predict_completion_days(read_warehouse(spark, data_dir), split_date)


def monthly_money_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Gross spend and commission forecast per product type, next months."""
    return forecast_plan.forecast_monthly_money(read_warehouse(spark, data_dir), horizon)


# ------------------------------------------------------------- streaming --


def stream_status_counts(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Order counts per creation month and status, kept by a stream over f_order."""
    return stream_jobs.status_counts(spark, data_dir, _out(spark, out_dir, "stream-status"))


def stream_load_monitor(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Per load day: rows, late, done and midnight rows, from a stream over f_order."""
    return stream_jobs.load_monitor(spark, data_dir, _out(spark, out_dir, "stream-loads"))


def stream_source_orders_dedup(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """Distinct rows of the wide source, ingested as a stream."""
    return stream_jobs.dedup_rows(spark, data_dir, _out(spark, out_dir, "stream-dedup"))


def stream_customer_report(spark: SparkSession, data_dir: str, out_dir=None) -> DataFrame:
    """The monthly customer report kept current by a stream over f_order."""
    return stream_jobs.customer_report(spark, data_dir, _out(spark, out_dir, "stream-report"))


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend per product type against its previous month."""
    return analytics.category_month_over_month(read_warehouse(spark, data_dir))


def category_report_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders and spend per category, by each product's category when it was ordered."""
    history = read_table(spark, data_dir, "product_type_history", schemas.PRODUCT_TYPE_HISTORY)
    return categories.report_as_ordered(read_warehouse(spark, data_dir), history)


def commission_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored commission of each month, split over product categories."""
    return categories.commission_by_category(read_warehouse(spark, data_dir))


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that most buyers of a product also bought."""
    work = WorkArea(spark, scratch_path(spark, "also-bought"))
    return categories.also_bought(read_warehouse(spark, data_dir), work.keep)


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly customer report in ascending order of its months."""
    return report_plan.sort_by_period(report_plan.customer_report(read_warehouse(spark, data_dir)))


def repeat_purchase_model(spark: SparkSession, data_dir: str, at: str = "2024-10-01") -> DataFrame:
    """How likely each customer orders again within three months of ``at``, learnt from the year before."""
    day = dt.date.fromisoformat(at)
    cuts = [month_start(day, -months) for months in (3, 6, 9, 12)]
    return repeat_purchase.repeat_probability(_lines(spark, data_dir), day, cuts)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they order."""
    work = WorkArea(spark, scratch_path(spark, "segments"))
    return people.customer_segments(read_warehouse(spark, data_dir), work.keep)


def craftsman_workload(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """How many orders each craftsman had in work at once, month by month."""
    return people.craftsman_workload(read_warehouse(spark, data_dir), dt.date.fromisoformat(as_of))


def settle_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly run pays each craftsman, late orders included."""
    return people.settle_craftsmen(read_warehouse(spark, data_dir))


def consolidate_orders(spark: SparkSession, data_dir: str, run_ts=LOAD_TIME, out_dir=None) -> DataFrame:
    """Load the batch so that an order which several sources send is stored once; continues ``out_dir``."""
    root = _out(spark, out_dir, "orders-once")
    if not load_plan.warehouse_tables(spark, root)["f_order"].exists():
        load_plan.store_warehouse(spark, read_warehouse(spark, data_dir), root)
    return order_consolidation.load_orders_once(spark, read_sources(spark, data_dir), root, _ts(run_ts))

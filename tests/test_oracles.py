"""Jobs against their DuckDB statements of the expected result.

Each statement lives beside the job's code, in a ``sql`` folder, and runs
over views named like the tables. Both sides are compared as multisets of
rows, on the plain table sets and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

import atelier
from atelier import jobs
from comparing import assert_same_rows, data_root, duck

ROOT = Path(atelier.__file__).parent

ORACLES = {
    "order_lines": "plans/sql/order_lines.sql",
    "customer_report": "plans/sql/customer_report.sql",
    "customer_month_money": "plans/sql/customer_month_money.sql",
    "median_completion_days": "plans/sql/median_completion_days.sql",
    "status_counts": "plans/sql/status_counts.sql",
    "category_counts": "plans/sql/category_counts.sql",
    "top_product_category": "plans/sql/top_product_category.sql",
    "craftsman_counts": "plans/sql/craftsman_counts.sql",
    "top_craftsman": "plans/sql/top_craftsman.sql",
    "craftsman_report": "plans/sql/craftsman_report.sql",
    "platform_revenue_by_month": "plans/sql/platform_revenue_by_month.sql",
    "product_type_monthly": "plans/sql/product_type_monthly.sql",
    "customer_cohorts": "plans/sql/customer_cohorts.sql",
    "top_craftsmen_overall": "plans/sql/top_craftsmen_overall.sql",
    "completion_time_by_craftsman": "plans/sql/completion_time_by_craftsman.sql",
    "completion_sla_by_month": "plans/sql/completion_sla_by_month.sql",
    "customer_lifetime_value": "plans/sql/customer_lifetime_value.sql",
    "top_products_by_type_month": "plans/sql/top_products_by_type_month.sql",
    "customer_age": "plans/sql/customer_age.sql",
    "avg_customer_age": "plans/sql/avg_customer_age.sql",
    "stale_open_orders": "plans/sql/stale_open_orders.sql",
    "orphan_facts": "plans/sql/orphan_facts.sql",
    "duplicate_fact_keys": "plans/sql/duplicate_fact_keys.sql",
    "email_variants": "plans/sql/email_variants.sql",
    "late_orders": "plans/sql/late_orders.sql",
    "dimension_changes_since": "plans/sql/dimension_changes_since.sql",
    "affected_customers": "plans/sql/affected_customers.sql",
    "affected_customer_history": "plans/sql/affected_customer_history.sql",
    "affected_report_periods": "plans/sql/affected_report_periods.sql",
    "category_month_over_month": "plans/sql/category_month_over_month.sql",
    "category_report_as_ordered": "plans/sql/category_report_as_ordered.sql",
    "customer_segments": "plans/sql/customer_segments.sql",
    "craftsman_workload": "plans/sql/craftsman_workload.sql",
    "settle_craftsmen": "plans/sql/settle_craftsmen.sql",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, name, scale):
    folder = f"{data_root()}/{scale}"
    sql = (ROOT / ORACLES[name]).read_text()
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), sql)

"""The repeat-purchase model against a rule of two groups, and what it may know."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from atelier import jobs
from atelier.plans import repeat_purchase
from comparing import duck

AT = dt.date(2024, 10, 1)
# Per customer with a line before the cut: a line in the three months before it, and in those after.
OUTCOMES = """
SELECT customer_id, MAX((order_created_date >= $cut::DATE - INTERVAL 3 MONTH AND order_created_date < $cut)::INT) AS recent,
    MAX((order_created_date >= $cut AND order_created_date < $cut::DATE + INTERVAL 3 MONTH)::INT) AS again
FROM f_order JOIN d_customer USING (customer_id) JOIN d_product USING (product_id) JOIN d_craftsman USING (craftsman_id)
GROUP BY customer_id HAVING MIN(order_created_date) < $cut
"""


def _outcomes(con, cut):
    return {c: (recent, again) for c, recent, again in con.execute(OUTCOMES, {"cut": cut}).fetchall()}


def test_squared_error_is_below_that_of_the_rule(spark, mid_dir):
    con = duck(mid_dir)
    past, future = _outcomes(con, dt.date(2024, 7, 1)), _outcomes(con, AT)
    rule = {}
    for group in (0, 1):
        known = [again for recent, again in past.values() if recent == group]
        rule[group] = sum(known) / len(known)
    found = {r.customer_id: r.probability for r in jobs.repeat_purchase_model(spark, mid_dir).collect()}
    assert found.keys() == future.keys() and all(0 <= p <= 1 for p in found.values())
    model_error = sum((found[c] - again) ** 2 for c, (_, again) in future.items()) / len(future)
    rule_error = sum((rule[recent] - again) ** 2 for recent, again in future.values()) / len(future)
    assert model_error < 0.97 * rule_error


def test_nothing_after_the_cut_is_used(spark):
    # Orders made up for the test.
    days = [(c, dt.date(2022, 1, 1) + dt.timedelta(days=(c * 37 + k * (40 + c)) % 1200)) for c in range(60) for k in range(12)]
    lines = spark.createDataFrame(days, "customer_id long, order_created_date date")
    cuts = [dt.date(2024, 1, 1), dt.date(2024, 7, 1)]
    known = repeat_purchase.repeat_probability(lines, AT, cuts).collect()
    cut = repeat_purchase.repeat_probability(lines.where(F.col("order_created_date") < F.lit(AT)), AT, cuts).collect()
    assert sorted(map(tuple, known)) == sorted(map(tuple, cut))
    with pytest.raises(ValueError):
        repeat_purchase.repeat_probability(lines, AT, [dt.date(2024, 8, 1)])


def test_first_customers_get_a_half(spark):
    lines = spark.createDataFrame([(1, dt.date(2024, 9, 30))], "customer_id long, order_created_date date")
    assert [tuple(r) for r in repeat_purchase.repeat_probability(lines, AT, [dt.date(2024, 1, 1)]).collect()] == [(1, 0.5)]
    assert repeat_purchase.repeat_probability(lines.limit(0), AT, [dt.date(2024, 1, 1)]).count() == 0

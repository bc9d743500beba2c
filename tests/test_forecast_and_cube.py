"""The value forecast against what followed, the dashboard cube and follow-ups against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comeback.config import DEFAULT_CONFIG
from comeback.operators import forecast
from comeback.plans import queries as q
from comeback.sources.tables import load_inputs
from comeback.streaming import followups
from tests.test_new_customers import ALL, Purchases

BACK, NOW = dt.date(2018, 3, 1), dt.date(2018, 9, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def uploads(request, data_dir) -> Purchases:
    return Purchases(os.path.join(data_dir, request.param))


def test_forecast_comes_near_what_followed(spark, data_dir):
    uploads = Purchases(os.path.join(data_dir, "sf0.1"))
    got = [r for r in q.build_customer_value_forecast_table(spark, uploads.folder).collect()]
    assert all(0 <= r.expected_orders < float("inf") and 0 <= r.expected_revenue < float("inf") for r in got)
    people, paid = uploads.until(dt.datetime(2018, 10, 31)), uploads.paid()
    for day in (BACK, NOW):
        assert {r[1] for r in got if r.as_of == day} == {who for who, rows in people.items() if rows[0][0].date() < day}
    orders, value = 0, defaultdict(Decimal)
    own = sorted((r for r in got if r.as_of == BACK), key=lambda r: (-r.expected_revenue, r[1]))
    for r in own:
        for at, order in people[r[1]]:
            if BACK <= at.date() < NOW:
                orders += 1
                value[r[1]] += paid.get(order, 0)
    total = float(sum(value.values()))
    print(orders, sum(r.expected_orders for r in own), total, sum(r.expected_revenue for r in own))
    assert orders >= 200 and abs(sum(r.expected_orders for r in own) - orders) < 0.4 * orders
    assert abs(sum(r.expected_revenue for r in own) - total) < 0.4 * total
    assert sum(value[r[1]] for r in own[: len(own) // 2]) > 0.75 * float(total)


def test_forecast_knows_nothing_of_later_days(spark, uploads):
    i = load_inputs(spark, uploads.folder)
    before = F.col("order_purchase_timestamp") < F.lit("2018-03-01").cast("timestamp_ntz")
    rows = []
    for orders in (i.shop_orders, i.shop_orders.where(before)):
        facts = forecast.purchase_facts(orders, i.buyers, i.order_payments, i.order_reviews, DEFAULT_CONFIG)
        rows.append(sorted((r[1], round(r[2], 9), round(r[3], 6)) for r in forecast.customer_value_forecast(facts, (BACK,)).collect()))
    assert rows[0] == rows[1]


def test_followups_do_not_depend_on_arrival(spark, uploads, tmp_path):
    want = {}
    for who, rows in uploads.until(ALL).items():
        delivered = uploads.orders[rows[0][1]]["order_delivered_customer_date"]
        if delivered:
            due, others = delivered + dt.timedelta(7), [at for at, _ in rows[1:]]
            if not any(at < due for at in others):
                want[who] = (rows[0][1], due, min(others, default=None))
    i, folder = load_inputs(spark, uploads.folder), str(tmp_path / "orders")

    def run():
        return followups.first_order_followups(spark, folder, i.buyers, str(tmp_path / "checkpoint"), str(tmp_path / "log"))

    # The newest orders come first; the run stops, then the older ones arrive, some orders a second time.
    late = F.col("order_purchase_timestamp") < F.lit("2018-01-01").cast("timestamp_ntz")
    i.shop_orders.where(~late | F.col("order_purchase_timestamp").isNull()).repartition(3).write.parquet(folder)
    run()
    i.shop_orders.where(late).repartition(2).write.mode("append").parquet(folder)
    i.shop_orders.limit(200).write.mode("append").parquet(folder)
    for _ in range(2):
        got = run().collect()
        assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert spark.table("first_order_followups").count() == len(want)

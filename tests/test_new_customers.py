"""Clean orders, shared buyers, the campaign and repeat rates against plain Python, on uploads with nulls, copies and repeated keys."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from comeback.config import DEFAULT_CONFIG
from comeback.operators import baskets, sellers
from comeback.plans import queries as q
from tests.test_results import rounded


class Purchases:
    """Rows of one folder of uploads, and each known person's purchases in order."""

    def __init__(self, folder: str):
        self.folder = folder
        self.person = {b["customer_id"]: b["customer_unique_id"] for b in self.rows("buyers")}
        self.state = {b["customer_id"]: b["customer_state"] for b in self.rows("buyers")}
        self.orders = {o["order_id"]: o for o in self.rows("shop_orders")}
        self.lines = defaultdict(list)
        for line in self.rows("order_lines"):
            self.lines[line["order_id"]].append(line)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(os.path.join(self.folder, f"{name}.parquet")).to_pylist()

    def until(self, end: dt.datetime) -> dict[str, list[tuple]]:
        people = defaultdict(list)
        for o in self.orders.values():
            at, who = o["order_purchase_timestamp"], self.person.get(o["customer_id"])
            if who and o["order_status"] == "delivered" and at and dt.datetime(2017, 1, 1) <= at < end:
                people[who].append((at, o["order_id"]))
        return {p: sorted(rows) for p, rows in people.items()}

    def paid(self) -> dict[str, Decimal]:
        values = {(p["order_id"], p["payment_sequential"]): p["payment_value"] for p in self.rows("order_payments")}
        total = defaultdict(Decimal)
        for (order, _), value in values.items():
            if value is not None and value > 0:
                total[order] += value
        return total


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def uploads(request, data_dir) -> Purchases:
    return Purchases(os.path.join(data_dir, request.param))


ALL = dt.datetime(2019, 1, 1)


def test_clean_and_rejected_orders(spark, uploads):
    paid, accepted, rejected = uploads.paid(), {}, {}
    for order, o in uploads.orders.items():
        who, at = uploads.person.get(o["customer_id"]), o["order_purchase_timestamp"]
        faults = [f for f, ok in (("missing_customer_id", who), ("missing_date", at), ("missing_payment", paid.get(order))) if not ok]
        if faults:
            rejected[order] = faults
        else:
            value = sum((x["price"] + x["freight_value"] for x in uploads.lines[order]), Decimal(0))
            accepted[order] = (who, o["order_status"].strip(" ").lower(), at, paid[order], len(uploads.lines[order]), value)
    for _ in range(2):  # a rerun replaces both tables
        got = q.build_clean_orders_table(spark, uploads.folder).collect()
        assert {r.order_id: tuple(r)[1:] for r in got} == accepted and len(got) == len(accepted)
        left = spark.table("rejected_orders").collect()
        assert {r.order_id: r.faults for r in left} == rejected and len(left) == len(rejected)


def also_bought(uploads: Purchases) -> dict[tuple[str, int], tuple]:
    buyers = defaultdict(set)
    common = Counter()
    for who, rows in uploads.until(ALL).items():
        products = {line["product_id"] for _, order in rows for line in uploads.lines[order]}
        for p in products:
            buyers[p].add(who)
        common.update(combinations(sorted(products), 2))
    near = defaultdict(list)
    for (a, b), n in common.items():
        if n >= 2:
            share = Fraction(n, len(buyers[a] | buyers[b]))
            near[a].append((-share, b, n))
            near[b].append((-share, a, n))
    return {(p, i + 1): (b, n, float(-s)) for p, found in near.items() for i, (s, b, n) in enumerate(sorted(found)[:5])}


def test_also_bought_products(spark, uploads):
    got = q.also_bought_products(spark, uploads.folder).collect()
    assert {(r.product_id, r.position): tuple(r)[2:] for r in got} == also_bought(uploads)


@pytest.mark.parametrize("chunk", [2, 1000])
def test_shared_buyers_of_very_active_people(spark, chunk):
    # Made-up baskets: one person bought everything, another one half of it, the others two products each.
    items = {"all": range(40), "half": range(0, 40, 2), "a": (0, 1), "b": (0, 1), "c": (3, 4), "d": (6, 7, 7)}
    rows = [(p, f"{p}{i}", f"x{i:02d}") for p, own in items.items() for i in own]
    bought = spark.createDataFrame([r[:2] for r in rows], "customer_unique_id string, order_id string").distinct()
    lines = spark.createDataFrame([r[1:] for r in rows], "order_id string, product_id string")
    got = {(r.product_id, r.also_product_id): r.common_customers for r in baskets.also_bought(bought, lines, top=99, chunk=chunk).collect()}
    common = Counter(pair for own in items.values() for x, y in combinations(sorted({f"x{i:02d}" for i in own}), 2) for pair in ((x, y), (y, x)))
    assert got == {pair: n for pair, n in common.items() if n > 1}
    assert baskets.also_bought(bought.limit(0), lines).count() == 0


def test_seller_repeat_rate(spark, uploads):
    first, last = {}, {}
    for who, rows in uploads.until(ALL).items():
        last[who] = rows[-1][0]
        for at, order in rows:
            for line in uploads.lines[order]:
                first.setdefault((line["seller_id"], who), at)
    n, again = Counter(s for s, _ in first), Counter(s for (s, who), at in first.items() if last[who] > at)
    want = {s: (k, again[s], float(rounded(Fraction(100 * again[s], k)))) for s, k in n.items()}
    for least in (0, 100):
        bought = q.jobs.purchases_of(q.tables.load_inputs(spark, uploads.folder), DEFAULT_CONFIG)
        got = sellers.seller_repeat_rate(bought, q.tables.load_inputs(spark, uploads.folder).order_lines, least).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == {s: w for s, w in want.items() if w[0] > least}

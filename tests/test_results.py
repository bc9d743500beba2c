"""Results worked out row by row in plain Python equal the Spark queries, on uploads with nulls, copies and repeated keys."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from comeback.plans import queries as q
from comeback.sources.store import replace_table

START, END, SNAPSHOT = dt.datetime(2017, 1, 1), dt.datetime(2019, 1, 1), dt.date(2018, 9, 1)


def rounded(value: Fraction, places: int = 2) -> Decimal:
    exact = Decimal(value.numerator) / Decimal(value.denominator)
    return exact.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


class Uploads:
    """Uploads of one folder as lists of rows, and what follows from them for each person."""

    def __init__(self, folder: str):
        self.folder = folder
        buyers = defaultdict(list)
        for b in self.rows("buyers"):
            buyers[b["customer_id"]].append(b["customer_unique_id"])
        self.purchases = [
            (person, o["order_id"], o["order_purchase_timestamp"])
            for o in self.rows("shop_orders")
            if o["order_status"] == "delivered" and o["order_purchase_timestamp"] and START <= o["order_purchase_timestamp"] < END
            for person in buyers[o["customer_id"]]
        ]
        paid = defaultdict(list)
        for p in self.rows("order_payments"):
            if p["payment_value"] is not None and p["payment_value"] > 0:
                paid[p["order_id"]].append(p["payment_value"])
        self.people = defaultdict(list)
        for person, order, at in self.purchases:
            if person is not None:
                self.people[person] += [(order, at, value) for value in paid[order]]
        self.people = {p: rows for p, rows in self.people.items() if rows}

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(os.path.join(self.folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def uploads(request, data_dir) -> Uploads:
    return Uploads(os.path.join(data_dir, request.param))


def test_customer_master(spark, uploads):
    want = {}
    for person, rows in uploads.people.items():
        first, last, total = min(r[1] for r in rows), max(r[1] for r in rows), sum(r[2] for r in rows)
        want[person] = (
            len({r[0] for r in rows}), total, rounded(Fraction(total) / len(rows)), first.date(), last.date(),
            (last.date() - first.date()).days, (SNAPSHOT - last.date()).days, first.year, first.month,
        )
    got = q.build_customer_master_table(spark, uploads.folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_cohort_retention(spark, uploads):
    months = defaultdict(set)
    for person, _, at in uploads.purchases:
        if person is not None:
            months[person].add(at.year * 12 + at.month - 1)
    size, active = Counter(min(m) for m in months.values()), Counter()
    for m in months.values():
        active.update((min(m), x - min(m)) for x in m if x - min(m) <= 12)
    want = {(dt.date(c // 12, c % 12 + 1, 1), k): (size[c], n, float(rounded(Fraction(100 * n, size[c])))) for (c, k), n in active.items()}
    got = q.build_cohort_retention_table(spark, uploads.folder).collect()
    assert {(r.cohort_month, r.months_since_first_purchase): (r.cohort_customers, r.retained_customers, r.retention_rate_pct) for r in got} == want


def test_a_table_is_replaced_over_leftovers_of_a_stopped_run(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS leftovers")
    home = spark.sql("DESCRIBE DATABASE leftovers").where("info_name = 'Location'").first()[1].removeprefix("file:")
    os.makedirs(os.path.join(home, "numbers", "_temporary"))
    assert replace_table(spark.range(5), "numbers", database="leftovers").count() == 5
    spark.sql("DROP TABLE leftovers.numbers")  # as a new session without a shared catalog sees it
    assert replace_table(spark.range(3), "numbers", database="leftovers").count() == 3
    assert replace_table(spark.table("leftovers.numbers").where("id > 0"), "numbers", database="leftovers").count() == 2

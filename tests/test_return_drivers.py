"""What goes with a return, against plain Python and another way to the same minimum."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from comeback.operators import return_drivers
from comeback.plans import queries as q
from tests.test_new_customers import Purchases


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def uploads(request, data_dir) -> Purchases:
    return Purchases(os.path.join(data_dir, request.param))


def first_orders(uploads: Purchases) -> list[tuple[str, str, dt.datetime, bool]]:
    found = []
    for who, rows in uploads.until(dt.datetime(2018, 9, 1)).items():
        at, order = rows[0]
        if at.date() <= dt.date(2018, 6, 2):
            found.append((who, order, at, len(rows) > 1 and (rows[1][0].date() - at.date()).days <= 90))
    return found


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by many small steps down the slope of the penalised loss, person by person."""
    ridge = np.ones(x.shape[1])
    ridge[0] = 0
    weights = np.zeros(x.shape[1])
    weights[0] = math.log(y.mean() / (1 - y.mean()))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ weights))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-12)
        weights -= np.linalg.solve(bend, x.T @ (p - y) + ridge * weights)
    return weights


def test_repeat_driver_model(spark, uploads):
    low = {r["order_id"] for r in uploads.rows("order_reviews") if r["review_score"] in (1, 2)}
    names = {t["string_field_0"]: t["string_field_1"] or "unknown" for t in uploads.rows("category_translation") if t["string_field_0"] != "product_category_name"}
    category = {p["product_id"]: names.get(p["product_category_name"]) for p in uploads.rows("products")}
    paid, rows, returned = uploads.paid(), [], []
    for _, order, at, again in first_orders(uploads):
        o = uploads.orders[order]
        done, due = o["order_delivered_customer_date"], o["order_estimated_delivery_date"]
        facts = {"late_delivery": bool(done and due and done > due), "low_review": order in low, "high_value": paid.get(order, 0) >= Decimal(300), "december": at.month == 12}
        facts |= {f"category:{c}": True for c in (category.get(line["product_id"]) for line in uploads.lines[order]) if c}
        rows.append({f for f, holds in facts.items() if holds})
        returned.append(float(again))
    got = {r.feature: (r.customers, r.odds_ratio) for r in q.repeat_driver_model(spark, uploads.folder).collect()}
    if not 0 < sum(returned) < len(returned):
        assert got == {}
        return
    features = sorted(set().union(*rows) | {"late_delivery", "low_review", "high_value", "december"})
    x = np.array([[1.0, *(f in own for f in features)] for own in rows])
    want = dict(zip(features, np.exp(fit(x, np.array(returned))[1:])))
    assert {f: n for f, (n, _) in got.items()} == {f: sum(f in own for own in rows) for f in features}
    assert all(math.isclose(got[f][1], want[f], rel_tol=1e-4) for f in features)


def test_nobody_or_everybody_returned(spark):
    for returned in (0, 7):
        rows = spark.createDataFrame([(["december"], 7, returned)], "facts array<string>, customers long, returned long")
        assert return_drivers.repeat_driver_model(rows).count() == 0


def test_review_words_and_return(spark, uploads):
    messages = defaultdict(list)
    for r in uploads.rows("order_reviews"):
        messages[r["order_id"]].append(r["review_comment_message"] or "")
    users, people = defaultdict(set), {}
    for who, order, _, again in first_orders(uploads):
        for text in messages[order]:
            plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c)[0] != "M")
            for word in re.findall(r"[^\W_]+", plain):
                users[word].add(who)
                people[who] = again
    total, back = len(people), sum(people.values())
    got = {r.word: tuple(r)[1:] for r in q.review_words_and_return(spark, uploads.folder).collect()}
    assert got.keys() == users.keys()
    for word, own in users.items():
        n, r = len(own), sum(people[w] for w in own)
        below = n * (total - n) * back * (total - back)
        want = (n, r, (r / n) / (back / total) if back else None, total * (r * total - n * back) ** 2 / below if below else None)
        assert got[word][:2] == want[:2]
        assert all(a is b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got[word][2:], want[2:]))


def test_words_ignore_case_accents_and_marks(spark):
    text = "NÃO! não, Nao... não 5x\r\n❤️ótimo_2ª ñ"  # made up
    words = spark.createDataFrame([(text,), (None,), ("!",)], "t string").select(return_drivers.words_of("t").alias("w")).collect()
    assert [r.w for r in words] == [["nao", "nao", "nao", "nao", "5x", "otimo", "2ª", "n"], None, []]


def test_propensity_lift(spark, uploads):
    day, end = dt.datetime(2018, 3, 1), dt.datetime(2018, 9, 1)
    people = {who: [at for at, _ in rows] for who, rows in uploads.until(end).items()}
    ranked = {who: any(at >= day for at in times) for who, times in people.items() if sum(at < day for at in times) == 1}
    got = sorted(q.repeat_purchase_propensity_lift(spark, uploads.folder).collect())
    size, more = divmod(len(ranked), 10)
    assert [r.customers for r in got] == [size + (i < more) for i in range(10) if size + (i < more)]
    back = sum(ranked.values())
    assert sum(r.returned_customers for r in got) == back
    for r in got:
        assert math.isclose(r.return_rate_pct, 100 * r.returned_customers / r.customers)
        assert r.lift is None if not back else math.isclose(r.lift, r.return_rate_pct / (100 * back / len(ranked)), abs_tol=1e-12)
    if back >= 50:
        assert sum(r.returned_customers for r in got[:5]) > 0.6 * back

"""Cancellations, the product master, basket rules and drift, each against a plain Python version."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillsight.operators.cancellations import matched_cancellations, net_purchases, uncovered_cancellations
from tillsight.operators.cleaning import parse_customer_id
from tillsight.operators.drift import predictor_drift
from tillsight.sources import RAW_SCHEMA


def _net(lines):
    """Purchases and what is left of them, and uncovered units, cancellation by cancellation."""
    bought, taken, cancelled = Counter(), Counter(), Counter()
    for r in lines:
        if r.CustomerID is None or r.Quantity is None:
            continue
        who = int(Decimal(r.CustomerID)), r.StockCode
        if r.Quantity > 0 and r.Description is not None and (r.UnitPrice or 0) > 0:
            bought[who, r.InvoiceDate, r.InvoiceNo, r.UnitPrice] += r.Quantity
        elif r.Quantity < 0 and r.InvoiceNo.startswith("C"):
            cancelled[who, r.InvoiceDate] -= r.Quantity
    mine = defaultdict(list)
    for p in sorted(bought, reverse=True):
        mine[p[0]].append(p)
    uncovered = 0
    for who, when in sorted(cancelled, key=lambda c: c[1]):
        units = cancelled[who, when]
        for p in mine[who]:
            if p[1] <= when:
                n = min(units, bought[p] - taken[p])
                taken[p] += n
                units -= n
        uncovered += units
    return {(*p[0], p[2], p[1], p[3]): (n, taken[p], n - taken[p], (n - taken[p]) * p[3]) for p, n in bought.items()}, uncovered


def test_cancellations_in_any_order(spark):
    day = dt.datetime(2011, 1, 1)
    # made-up lines of one product: days, invoices, units and prices
    rows = [(1, "1", 5, "2"), (1, "2", 5, "2"), (1, "2", 3, "4"), (1, "C3", -4, "0"), (2, "C4", -20, "9"), (3, "5", 7, "1"),
            (3, "C6", -2, "1"), (4, "7", 1, "1"), (5, "C8", -3, "1"), (0, "C9", -1, "1")]
    raw = spark.createDataFrame([(i, "A", "apple", q, day + dt.timedelta(d), Decimal(p), "1.0", "X") for d, i, q, p in rows], RAW_SCHEMA)
    expected, uncovered = _net(raw.collect())
    matched = matched_cancellations(raw)
    assert {tuple(r[:5]): tuple(r[5:]) for r in net_purchases(matched).collect()} == expected
    assert {r.InvoiceNo: r.uncovered for r in uncovered_cancellations(matched).collect()} == {"C4": 11, "C9": 1} and uncovered == 12


def test_lines_move_once_to_match_cancellations(spark, capsys):
    matched_cancellations(spark.createDataFrame([], RAW_SCHEMA)).explain("simple")
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_customer_numbers_in_every_spelling(spark):
    texts = ["12345", "12345.0", " 7 ", "1e3", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_customer_id(F.col("t")).alias("n"))
    assert [r.n for r in found.orderBy("i").collect()] == [12345, 12345, 7, 1000, None]


def _rules(baskets, support, confidence):
    held = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    found = {}
    for s, n in held.items():
        for c in s if len(s) > 1 else ():
            rest = tuple(x for x in s if x != c)
            if 100 * n >= support * len(baskets) and 100 * n >= confidence * held[rest]:
                found[rest, c] = (n, n / len(baskets), n / held[rest], n / held[rest] / (held[c,] / len(baskets)))
    return found


def test_drift_is_the_largest_gap_of_shares(spark):
    before = spark.createDataFrame([(float(x), x % 3) for x in range(30)], "a double, b int")
    after = spark.createDataFrame([(x / 2, x % 3) for x in range(60)], "a double, b int")
    got = {r.predictor: r for r in predictor_drift(before, after, ["a", "b"], lambda df: df.cache()).collect()}

    def share(values, v):
        return sum(x <= v for x in values) / len(values)

    xs, ys = list(range(30)), [x / 2 for x in range(60)]
    assert got["a"].drift == pytest.approx(max(abs(share(xs, v) - share(ys, v)) for v in xs + ys))
    assert got["b"].drift == 0 and got["b"].trained_mean == pytest.approx(1)
    none = predictor_drift(before, after.limit(0), ["a", "b"], lambda df: df.cache()).collect()
    assert len(none) == 2 and all(r.drift is None and r.current_mean is None and r.trained_mean is not None for r in none)

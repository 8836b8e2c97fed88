"""Operators against plain-Python implementations of their definitions on random inputs.

Many random series are evaluated in one Spark job per test; inputs are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weekcast.functions import double_text, is_six_digits, parse_label, parse_number
from weekcast.operators import pricing


def moving_average_by_definition(values, order, complete_only):
    """Centred moving average of an ordered list, straight from the position formulas."""
    n, h = len(values), order // 2
    out = []
    for i in range(n):
        lo, hi = max(0, i - h), min(n - 1, i + h)
        full = i - h >= 0 and i + h <= n - 1
        if complete_only and not full:
            continue
        if order % 2 == 0 and full:
            ma = (sum(values[lo:hi + 1]) - 0.5 * (values[lo] + values[hi])) / order
        else:
            ma = sum(values[lo:hi + 1]) / (hi - lo + 1)
        out.append((values[i], ma))
    return out


def random_series(rnd, n_series):
    """Made-up series: repeated weeks, runs of copies, zeros, negatives and short series."""
    rows = []
    for s in range(n_series):
        weeks = rnd.randint(1, 80)
        for w in range(weeks):
            label = f"{2015 + w // 52}{w % 52 + 1:02d}"
            for _ in range(rnd.choice([1, 1, 1, 2, 3, 25])):
                rows.append((f"R{s % 3}", f"P{s}", label, float(rnd.choice([0, 1, 2, 2, 5, -3, 40]))))
    return rows


NUMBER = re.compile(r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*")


def finite_number(text):
    value = float(text.strip()) if NUMBER.fullmatch(text) else math.inf
    return value if math.isfinite(value) else None


def test_long_numbers_and_line_ends(spark):
    texts = ["1.2E+003", "1e100", "9" * 201, "1e400", "-1e400", "12\n", "1\n2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [finite_number(t) for t in texts] == [1200.0, 1e100, float("9" * 201), None, None, 12.0, None]
    labels = spark.createDataFrame([("201801",), ("201801\r",), ("201801\n",)], "t string")
    assert [r[0] for r in labels.select(is_six_digits(F.col("t"))).collect()] == [True, False, False]


def test_double_text_keeps_every_digit(spark):
    values = [1e-20, 1.2345678901234568e-10, -2.5e-4, 1e7, -1.25e7, 1.2345678901234567e16, 1e300, 0.05, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert [float(t) for t in texts] == values
    assert [t for t in texts if "E" in t] == ["1.0E300"]
    assert texts[3:5] == ["10000000.0", "-12500000.0"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t0123456789.+-eE,xN/A#", max_size=8), min_size=50,
                max_size=50))
def test_number_parsing_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    want = [finite_number(t) for t in texts]
    assert all((g is None and w is None) or (g is not None and w is not None and math.isclose(g, w))
               for g, w in zip(got, want)), list(zip(texts, got, want))


FORMS = re.compile(r"^([0-9]{4})(?:([0-9]{1,2})|;([0-9]{1,2})|([0-9]{2})W|-W([0-9]{2}))$")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" 0123456789;-W", min_size=4, max_size=9), min_size=60,
                max_size=60))
def test_label_parsing_matches_definition(spark, labels):
    df = spark.createDataFrame([(t,) for t in labels], "t string")
    p = parse_label(F.col("t"))
    got = [(r.c, r.v) for r in df.select(p["canonical"].alias("c"), p["valid"].alias("v")).collect()]
    want = []
    for t in labels:
        m = FORMS.match(t.strip(" "))
        week = int(next(g for g in m.groups()[1:] if g is not None)) if m else None
        ok = m is not None and 1 <= week <= 53
        want.append((f"{m.group(1)}{week:02d}" if ok else None, ok))
    assert got == want, [x for x in zip(labels, got, want) if x[1] != x[2]]


def test_reconciled_shares_match_definition(spark):
    """Made-up member sums per group, including negative values and groups summing to zero."""
    rnd = random.Random(5)
    rows = []
    for g in range(60):
        members = rnd.randint(1, 9)
        values = [round(rnd.uniform(-50, 400), 2) for _ in range(members)]
        if g % 10 == 0:
            values = [5.0, -5.0]
        rows += [(f"G{g}", f"M{m}", v) for m, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, m string, v double")
    got = {(r.g, r.m): (r.rounded, r.final) for r in
           pricing.reconcile_shares(df, ["g"], "m", "v").collect()}

    want = {}
    groups = {}
    for g, m, v in rows:
        groups.setdefault(g, {}).setdefault(m, 0.0)
        groups[g][m] += v
    for g, members in groups.items():
        total = sum(members.values())
        if total == 0:
            continue
        units = {m: math.floor(100.0 * s / total * 100.0 + 0.5) for m, s in members.items()}
        first = min(members)
        error = 10000 - sum(units.values())
        for m, u in units.items():
            want[(g, m)] = (u / 100.0, (u + error if m == first else u) / 100.0)
    assert got == want
    sums = Counter()
    for (g, _), (_, final) in got.items():
        sums[g] += round(final * 100)
    assert set(sums.values()) == {10000}


def test_price_lists_match_definition(spark):
    """Made-up quotes: repeated minimums, nulls, products without prices."""
    rnd = random.Random(8)
    rows, qid = [], 0
    for p in range(40):
        for _ in range(rnd.randint(0, 12)):
            qid += 1
            rows.append((f"P{p}", qid, rnd.choice([None, 500.0, 500.0, 700.0, 9000.0, 1200.0])))
    rows.append(("EMPTY", qid + 1, None))
    df = spark.createDataFrame(rows, "product_id string, quote_id long, price double")
    got = {r.product_id: r.prices for r in
           pricing.revise_price_lists(df, "product_id", "quote_id", "price", [9000.0], 0,
                                      100000.0).collect()}
    want = {}
    for p in {r[0] for r in rows}:
        lst = [price for _, _, price in sorted(r for r in rows if r[0] == p) if price is not None]
        low = min(lst) if lst else None
        lst = [v for v in lst + [9000.0] if low is None or v != low]
        if lst:
            lst[0] = 100000.0
        want[p] = sorted(lst, reverse=True)
    assert got == want


def test_tags_match_definition(spark):
    """Made-up tag texts with empty pieces, trailing separators and spaces."""
    rnd = random.Random(9)
    texts = ["".join(rnd.choice(["IT", "it", ";", " ", "PB", ";;"]) for _ in range(rnd.randint(0, 6)))
             for _ in range(200)] + [None, "", ";", ";;;"]
    df = spark.createDataFrame([(f"P{i}", t) for i, t in enumerate(texts)],
                               "product_id string, tags string")
    got = sorted(tuple(r) for r in pricing.split_tags(df, "tags", ["product_id"]).collect())
    want = []
    for i, t in enumerate(texts):
        if t is None:
            continue
        stripped = t.rstrip(";")
        if stripped == "":
            continue
        for pos, tag in enumerate(stripped.split(";")):
            want.append((f"P{i}", pos, tag, len(t), t.replace(";", "")))
    assert got == sorted(want)


@pytest.mark.parametrize("delta", [0, 1, 2])
def test_lookback_matches_definition(spark, delta):
    from weekcast.operators import filters

    labels = ["201501", "201652", "201701", "201801", "2018;1", "20165", None, "201852"]
    df = spark.createDataFrame([(w,) for w in labels], "yearweek string")
    got = sorted(r.yearweek for r in filters.lookback(df, delta).collect())
    six = [w for w in labels if w is not None and re.fullmatch(r"[0-9]{6}", w)]
    years = [int(w[:4]) for w in six]
    first = min(years) if delta == 0 else max(years) - delta
    assert got == sorted(w for w in six if int(w[:4]) >= first)

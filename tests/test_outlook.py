"""Forecast, promotion lift and region clusters against SQL, plain computations and their laws."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekcast.operators import clusters, outlook as forecasts, promotions
from weekcast.plans import outlook

SALES = "regionid string, product string, yearweek string, qty string"


@pytest.mark.parametrize("name", ["small", "odd", "medium"])
def test_seasonal_forecast_matches_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same_rows(outlook.seasonal_forecast(spark, folder), folder, outlook.SEASONAL_FORECAST_SQL)


def test_forecast_errors(spark):
    made = spark.createDataFrame([(3.0, 1.0), (5.0, 9.0), (7.0, None)], "forecast double, actual double")
    row = forecasts.forecast_errors(made).first()
    assert row["n_rows"] == 2 and math.isclose(row["rmse"], math.sqrt(10)) and row["mae"] == 3.0


@pytest.mark.parametrize("name", ["small", "odd", "medium"])
def test_promotion_lift_matches_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same_rows(outlook.promotion_lift(spark, folder), folder, outlook.PROMOTION_LIFT_SQL)


def test_promotion_lift_matches_a_plain_computation_and_keeps_its_law(spark):
    rng = random.Random(5)
    rows = []
    for series in range(6):
        for week in range(40):
            discount = rng.choice([0.0, 0.0, 0.1, 0.3, None]) if series else 0.3
            qty = rng.choice([0.0, float("nan"), None]) if series == 1 else rng.choice([5.0, 8.0, 13.0, None])
            rows.append((f"r{series}", "p", f"2016{week:02d}", f"g{series % 4}", discount, qty))
    groups: dict[tuple, list[tuple[float, float]]] = {}
    for series in range(6):
        x = [r for r in rows if r[0] == f"r{series}" and r[4] is not None and r[5] is not None and r[5] == r[5]]
        for i, row in enumerate(x):
            plain = [r[5] for r in x[max(0, i - 8):i + 9] if r[4] == 0]
            if row[4] > 0 and plain:
                groups.setdefault((row[3], row[4]), []).append((row[5], statistics.fmean(plain)))
    schema = "regionid string, product string, yearweek string, productgroup string, pro_percent double, qty double"
    made = spark.createDataFrame(rows + rows[:90], schema)
    found = {(r[0], r[1]): r for r in promotions.promotion_lift(made).collect()}
    assert found.keys() == groups.keys()
    scaled = made.withColumn("qty", F.col("qty") * 4)
    lifts = {(r[0], r[1]): r["lift"] for r in promotions.promotion_lift(scaled).collect()}
    for key, pairs in groups.items():
        qty, baseline = (statistics.fmean(p[k] for p in pairs) for k in (0, 1))
        assert found[key]["n_rows"] == len(pairs)
        assert math.isclose(found[key]["avg_qty"], qty) and math.isclose(found[key]["avg_baseline"], baseline)
        assert found[key]["lift"] == lifts[key]
        assert found[key]["lift"] is None if baseline == 0 else math.isclose(found[key]["lift"], qty / baseline)


def _assert_nearest_own_cluster(rows, k):
    members: dict[int, list] = {}
    for row in rows:
        members.setdefault(row["cluster"], []).append(row["profile"])
    assert sorted(members) == list(range(1, k + 1))
    means = {c: [statistics.fmean(column) for column in zip(*group)] for c, group in members.items()}
    for row in rows:
        own = math.dist(row["profile"], means[row["cluster"]])
        assert all(own <= math.dist(row["profile"], mean) * (1 + 1e-6) + 1e-12 for mean in means.values())


@pytest.mark.parametrize("name", ["small", "odd", "medium"])
def test_region_clusters_keep_the_nearest_cluster_law(spark, request, name):
    rows = outlook.region_clusters(spark, request.getfixturevalue(name)).collect()
    profiles = {tuple(r["profile"]) for r in rows}
    assert len({r["regionid"] for r in rows}) == len(rows) > 0
    assert len({(tuple(r["profile"]), r["cluster"]) for r in rows}) == len(profiles)
    _assert_nearest_own_cluster(rows, min(5, len(profiles)))


def test_region_profiles_match_a_plain_computation(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), rng.choice("pqr"), f"201{rng.randrange(5, 8)}{rng.randrange(0, 54):02d}",
             float(rng.randrange(-2, 30))) for _ in range(900)] + [("zero", "p", "201601", 0.0)]
    level = {}
    kept = [r for r in rows if r[0] is not None and 1 <= int(r[2][4:]) <= 52]
    for key in {r[:2] for r in kept}:
        level[key] = statistics.median(r[3] for r in kept if r[:2] == key)
    expected = {}
    for region in "ab":
        shares = {w: [r[3] / level[r[:2]] for r in kept if r[0] == region and int(r[2][4:]) == w and level[r[:2]] > 0]
                  for w in range(1, 53)}
        expected[region] = [statistics.median(s) if s else 1.0 for s in shares.values()]
    made = spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")
    found = {r["regionid"]: r["profile"] for r in clusters.region_profiles(made).collect()}
    assert found.keys() == expected.keys()
    for region, profile in expected.items():
        assert all(math.isclose(a, b) for a, b in zip(found[region], profile, strict=True))


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6, 40])
def test_clusters_of_few_or_repeated_profiles(spark, different):
    rng = random.Random(different)
    profiles = [[rng.choice([0.5, 1.0, 4.0]) + i for _ in range(3)] for i in range(different)]
    rows = [(f"r{i}", profiles[i % different]) for i in range(3 * different)]
    made = spark.createDataFrame(rows, "regionid string, profile array<double>")
    found = clusters.cluster_profiles(made).collect()
    assert len(found) == len(rows)
    if rows:
        _assert_nearest_own_cluster(found, min(5, different))


def test_empty_clusters_start_anew(spark):
    made = spark.createDataFrame([([float(i)], 1) for i in range(12)], "profile array<double>, n long")
    centres = clusters.settle(made, [[0.0], [500.0], [600.0]], 3)
    nearest = {min(range(3), key=lambda c: abs(centres[c][0] - i)) for i in range(12)}
    assert nearest == {0, 1, 2}

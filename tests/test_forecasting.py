"""Regression jobs: SQL for the data preparation, brute force and model laws for the fits."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from weekcast.plans import forecasting as fc

PREP = [
    (fc.split_by_period, fc.SPLIT_BY_PERIOD_SQL),
    (fc.assemble_features, fc.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", PREP, ids=[c[0].__name__ for c in PREP])
def test_preparation_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def _model_rows(folder):
    _, rows = duckdb_rows(folder, fc.ASSEMBLE_FEATURES_SQL)
    train = [(f, y) for _, _, yw, y, f in rows if yw <= fc.CUTOFF]
    test = [(f, y) for _, _, yw, y, f in rows if yw > fc.CUTOFF]
    return train, test


def test_linear_matches_least_squares(spark, odd):
    train, test = _model_rows(odd)
    x = np.array([[1.0, *f] for f, _ in train])
    y = np.array([v for _, v in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = fc.forecast_linear(spark, odd).collect()
    assert len(got) == len(test)
    assert all(r.prediction is not None for r in got)
    # Compare the metrics computed from the numpy fit with the Spark metrics.
    xt = np.array([[1.0, *f] for f, _ in test])
    yt = np.array([v for _, v in test])
    err = yt - xt @ beta
    m = fc.regression_metrics(spark, odd).first()
    assert m.n_test == len(test)
    assert m.rmse == pytest.approx(float(np.sqrt(np.mean(err ** 2))), rel=1e-6)
    assert m.mae == pytest.approx(float(np.mean(np.abs(err))), rel=1e-6)


def test_tree_laws(spark, odd):
    train, test = _model_rows(odd)
    got = fc.forecast_tree(spark, odd).collect()
    assert len(got) == len(test)
    preds = {r.prediction for r in got}
    assert len(preds) <= 32
    nodes = fc.describe_tree(spark, odd).collect()
    by_id = {n.node_id: n for n in nodes}
    assert sum(1 for n in nodes if n.depth == 0) == 1
    for n in nodes:
        if not n.is_leaf:
            assert by_id[n.left_child].depth == by_id[n.right_child].depth == n.depth + 1
            assert n.rule == f"{n.feature} <= {n.threshold}"
    assert max(n.depth for n in nodes) <= 5
    leaves = {round(n.prediction, 6) for n in nodes if n.is_leaf}
    assert {round(p, 6) for p in preds} <= leaves
    assert sum(1 for n in nodes if n.is_leaf) <= 32
    ys = [y for _, y in train]
    assert all(min(ys) <= p <= max(ys) for p in preds)


def test_forest_repeats_and_stays_in_range(spark, odd):
    train, _ = _model_rows(odd)
    ys = [y for _, y in train]
    first = sorted((r.regionid, r.product, r.item, r.yearweek, r.prediction)
                   for r in fc.forecast_forest(spark, odd).collect())
    second = sorted((r.regionid, r.product, r.item, r.yearweek, r.prediction)
                    for r in fc.forecast_forest(spark, odd).collect())
    assert first == second
    assert all(min(ys) - 1e-9 <= p[-1] <= max(ys) + 1e-9 for p in first)


def test_compare_models_and_report(spark, odd):
    rows = {r.model: (r.rmse, r.mae) for r in fc.compare_models(spark, odd).collect()}
    assert set(rows) == {"decision_tree", "linear_regression", "random_forest"}
    lin = fc.regression_metrics(spark, odd).first()
    assert rows["linear_regression"] == pytest.approx((lin.rmse, lin.mae), rel=1e-9)
    assert all(0 <= mae <= rmse for rmse, mae in rows.values())
    report = fc.forecast_report(spark, odd)
    assert report.columns == ["MEASURE", "PRODUCTGROUP", "PRODUCT", "ITEM", "YEARWEEK", "SALES"]
    counts = {r.MEASURE: r["count"] for r in report.groupBy("MEASURE").count().collect()}
    assert counts["REAL-QTY"] == counts["PREDICTION-QTY"] == lin.n_test


@pytest.mark.parametrize("job,sql", [(fc.forecast_linear, fc.FORECAST_LINEAR_SQL),
                                     (fc.regression_metrics, fc.REGRESSION_METRICS_SQL)],
                         ids=["forecast_linear", "regression_metrics"])
def test_least_squares_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert assert_same_rows(job(spark, folder), folder, sql, digits=5) > 0


def test_tree_leaves_predict_the_mean_of_their_training_rows(spark, odd):
    train, _ = _model_rows(odd)
    nodes = {n.node_id: n for n in fc.describe_tree(spark, odd).collect()}
    root = next(n for n in nodes.values() if n.depth == 0)
    index = {"week": 0, "pro_percent": 1, "holidaycode": 2}
    reached: dict[int, list[float]] = {}
    for features, label in train:
        node = root
        while not node.is_leaf:
            go_left = features[index[node.feature]] <= node.threshold
            node = nodes[node.left_child if go_left else node.right_child]
        reached.setdefault(node.node_id, []).append(label)
    assert reached
    for leaf, labels in reached.items():
        assert nodes[leaf].prediction == pytest.approx(sum(labels) / len(labels), rel=1e-9)
        assert nodes[leaf].n_train == len(labels)

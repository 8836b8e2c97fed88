"""Results of separate runs, exact file round trips, and inputs without usable rows."""

from __future__ import annotations

import pytest

from weekcast.operators import pricing
from weekcast.plans import enrichment, forecasting, loads, seasonal
from weekcast.sources.tables import WEEKLY_SELLOUT, read_table


@pytest.mark.parametrize("job", [
    seasonal.seasonality_for_products, enrichment.validate_sellout, enrichment.export_single_csv,
    enrichment.export_delimited_text, forecasting.describe_tree,
], ids=lambda j: j.__name__)
def test_earlier_results_stay_readable(spark, small, odd, job):
    first = job(spark, small)
    rows = first.count()
    job(spark, odd)
    job(spark, small)
    assert first.count() == rows


@pytest.mark.parametrize("values", [(0.1, 0.2, -0.3), (-0.3, 0.2, 0.1)])
def test_shares_of_a_group_that_sums_to_zero(spark, values):
    df = spark.createDataFrame([("G", str(i), v) for i, v in enumerate(values)], "g string, m string, v double")
    assert pricing.reconcile_shares(df, ["g"], "m", "v").count() == 0


def test_shares_of_extreme_values(spark):
    df = spark.createDataFrame([("G", "a", 1e300), ("G", "b", -9.99e299), ("H", "a", 1e-9), ("H", "b", 1e15),
                                ("H", "c", -1e15)], "g string, m string, v double")
    out = pricing.reconcile_shares(df, ["g"], "m", "v").collect()
    assert len(out) == 5


def test_loads_without_a_region_all_stay(spark, small):
    row = read_table(spark, small, "weekly_sellout").where("qty rlike '^[0-9]+$'").first().asDict()
    rows = [row | {"regionid": None, "idx": i} for i in (1, 2, 2)]
    got = loads.latest_load_rows(spark.createDataFrame(rows, WEEKLY_SELLOUT)).collect()
    assert sorted((r.idx, r.n_rows) for r in got) == [(1, 1), (2, 2)]

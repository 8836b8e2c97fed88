"""Series statistics jobs against reference SQL, plus small hand-made cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from weekcast.plans import series

CASES = [
    (series.series_stats, series.SERIES_STATS_SQL),
    (series.series_stats_nested, series.SERIES_STATS_NESTED_SQL),
    (series.attach_series_stats, series.ATTACH_SERIES_STATS_SQL),
    (series.ratio_to_mean, series.RATIO_TO_MEAN_SQL),
    (series.series_position, series.SERIES_POSITION_SQL),
    (series.collect_series, series.COLLECT_SERIES_SQL),
    (series.capped_mean_report, series.CAPPED_MEAN_REPORT_SQL),
    (series.named_series_lists, series.NAMED_SERIES_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0

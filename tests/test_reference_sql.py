"""Each report equals its independently written reference SQL on the sample lakes."""

from __future__ import annotations

import pytest

from fundlake.plans import reference_sql, runs
from tests.compare import assert_same

ORDERED = {"upcoming_distributions", "distribution_history", "list_funds", "screen_funds"}


@pytest.mark.parametrize("name", sorted(reference_sql.BY_REPORT))
def test_report_matches_reference_sql(spark, small_lake, name):
    df = getattr(runs, name)(spark, small_lake)
    assert_same(df, small_lake, reference_sql.BY_REPORT[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["fund_snapshots", "trailing_yields", "dedupe_latest", "combine_fundamentals", "fund_golden_record",
                                  "segment_summary", "fund_liquidity_ranking", "release_changes"])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_lake, name):
    df = getattr(runs, name)(spark, odd_lake)
    assert_same(df, odd_lake, reference_sql.BY_REPORT[name], ordered=name in ORDERED)

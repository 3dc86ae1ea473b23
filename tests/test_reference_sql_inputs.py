"""Scans, filters, universe, dataset reports and landings equal their reference SQL."""

from __future__ import annotations

import pytest

from fundlake.plans import reference_sql_inputs as ref
from fundlake.plans import runs
from tests.compare import assert_same

# Reports run on the odd lake too: null cells, repeated rows and repeated keys.
ON_ODD_ROWS = ["scan_fund_list", "scan_distributions", "scan_price_history", "scan_fixed_width_quotes",
               "build_universe", "coverage_report", "export_serving", "quality_gate", "refresh_chosen_funds"]


@pytest.mark.parametrize("name", sorted(ref.BY_REPORT))
def test_report_matches_reference_sql(spark, small_lake, name):
    assert_same(getattr(runs, name)(spark, small_lake), small_lake, ref.BY_REPORT[name])


@pytest.mark.parametrize("name", ON_ODD_ROWS)
def test_report_matches_reference_sql_on_odd_rows(spark, odd_lake, name):
    assert_same(getattr(runs, name)(spark, odd_lake), odd_lake, ref.BY_REPORT[name])


@pytest.mark.parametrize("name", sorted(ref.LANDINGS))
def test_landing_matches_reference_sql(spark, small_lake, name):
    sql, columns = ref.LANDINGS[name]
    assert_same(getattr(runs, name)(spark, small_lake).select(*columns), small_lake, sql)


def test_landing_payload_is_never_null(spark, small_lake):
    landed = runs.land_raw(spark, small_lake)
    assert landed.where("payload IS NULL").count() == 0

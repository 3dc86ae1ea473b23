"""The regulator scans equal a plain-Python reading of the same archives."""

from __future__ import annotations

import pytest

from fundlake.plans import runs
from fundlake.sources.regulator import split_quoted
from tests import regulator_reference as ref


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


SCANS = {
    "scan_fund_registry": ref.fund_registry,
    "scan_property_vacancy": ref.property_vacancy,
    "quarantine_filing_rejects": ref.filing_rejects,
    "classify_regulator_funds": ref.regulator_labels,
}


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SCANS))
def test_scan_matches_plain_reading(spark, data_root_dir, lake, name):
    folder = f"{data_root_dir}/{lake}"
    got = [tuple(r) for r in getattr(runs, name)(spark, folder).collect()]
    assert _norm(got) == _norm(SCANS[name](folder))


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_locale_numbers_match_plain_reading(spark, data_root_dir, lake):
    folder = f"{data_root_dir}/{lake}"
    want = ref.locale_numbers(folder)
    keys = {r[:3] for r in want}
    got = [tuple(r) for r in runs.clean_locale_numbers(spark, folder).collect() if tuple(r)[:3] in keys]
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("lake", ["sf0.01", "odd"])
def test_zipped_rows_match_plain_reading(spark, data_root_dir, lake):
    folder = f"{data_root_dir}/{lake}"
    got = [(r[0], r[1], r[2], r[3], tuple(r[4]), tuple(r[5])) for r in runs.scan_zipped_csv(spark, folder).collect()]
    plain = [(a, m, p, n, tuple(h), tuple(c), q) for a, m, p, n, h, c, q in ref.rows(folder) if n >= 2]
    assert {r[:4] for r in got} == {r[:4] for r in plain}
    unquoted = {r[:4] for r in plain if not r[6]}
    assert _norm([r for r in got if r[:4] in unquoted]) == _norm([r[:6] for r in plain if not r[6]])


def test_stray_quotes_are_kept_inside_a_quoted_cell():
    # Made-up lines in the shape of filings with stray quotes.
    assert split_quoted('1;"Fundo Alfa "Fundo";BRAAAACTF001') == ["1", 'Fundo Alfa "Fundo', "BRAAAACTF001"]
    assert split_quoted('"a""b";c"d;') == ['a"b', 'c"d', ""]
    assert split_quoted('"open;cell') == ["open;cell"]


def test_lenient_quoting_agrees_with_a_character_reader():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet='ab ;"', max_size=24))
    def same(line):
        assert split_quoted(line) == ref.lenient_cells(line)

    same()

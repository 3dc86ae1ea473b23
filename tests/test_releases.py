"""Changes between two releases: each kind of change, nulls, tolerance and rows landed again."""

from __future__ import annotations

import datetime as dt
from fundlake.operators import releases

DAY, NAN, INF = dt.date(2026, 6, 1), float("nan"), float("inf")


def test_days_and_kinds_tell_rows_apart(spark):
    """Invented distributions of one fund and day, of two kinds."""
    def dividends(*rows):
        return spark.createDataFrame([("AAAA11", DAY, kind, amount) for kind, amount in rows], "ticker string, ex_date date, kind string, amount double")

    old, new = dividends(("dividend", 1.0), ("amortization", 2.0)), dividends(("dividend", 1.0), ("amortization", 3.0))
    assert [tuple(row) for row in releases.table_changes("dividends", old, new).collect()] == [
        ("dividends", "AAAA11", DAY, "amortization", "changed")]

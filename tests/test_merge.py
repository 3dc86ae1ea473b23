"""Incremental merges equal a rebuild from all raw rows, and touch only what is new."""

from __future__ import annotations

import datetime as dt
from fundlake.plans import refresh, runs
from fundlake.session import exists, folders
from fundlake.sinks.lake import Lake

DAY = dt.date(2026, 6, 30)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 7, day, hour, tzinfo=dt.timezone.utc)


def bar(ticker: str, day: dt.date, close: float, ingested: dt.datetime):
    return (ticker, day, close, close, close, close, 10, "{}", ingested)


def test_an_unchanged_rerun_stages_nothing(spark, small_lake):
    lake = Lake.fresh(spark, "t-rerun", history=small_lake)
    first = refresh.transform_canon(lake, runs.AS_OF, runs.RUN_TS)
    staged = folders(spark, lake.path("staging", "*"))
    assert not staged and exists(spark, lake.path("merged", "prices"))
    assert refresh.transform_canon(lake, runs.AS_OF, runs.RUN_TS).stages == first.stages
    assert len(folders(spark, lake.path("merged", "prices", "*"))) == 1

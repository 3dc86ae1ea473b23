"""The daily run stage by stage, the run for chosen funds, and publishes that stop between two writes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fundlake.plans import refresh, runs
from fundlake.session import exists, read_text
from fundlake.sinks.lake import Lake
from fundlake.tables import read_table


def settings(**changed) -> refresh.RunSettings:
    return refresh.RunSettings(runs.AS_OF, runs.RUN_TS, runs.UNIVERSE_YEAR, **{"min_funds": 1, "run_id": "r1"} | changed)


def test_a_failed_merge_skips_what_follows_and_is_reported(spark, small_lake, monkeypatch):
    lake = Lake.fresh(spark, "t-fails", history=small_lake)
    stage = refresh.run_canon_stage

    def failing(lake, name, *rest):
        if name == "prices":
            raise RuntimeError("made-up failure")
        return stage(lake, name, *rest)

    monkeypatch.setattr(refresh, "run_canon_stage", failing)
    pages, responses = (read_table(spark, small_lake, n) for n in ("fund_list_responses", "quote_responses"))
    report = refresh.daily_refresh(lake, pages, responses, settings())
    outcome = {name: tuple(rest) for name, *rest in report.stages}
    assert outcome["funds"][0] == "ok" and outcome["prices"] == ("failed", 0, 1)
    assert all(outcome[name] == ("skipped", 0, 0) for name in refresh.DAILY_STAGES[refresh.DAILY_STAGES.index("distributions"):])
    written = json.loads(read_text(spark, lake.path("reports", "r1.json")))
    assert "made-up failure" in written["failure"] and len(written["stages"]) == len(refresh.DAILY_STAGES)


def test_responses_delivered_again_are_not_parsed(spark, small_lake):
    """The second delivery has the same ids, and bodies that raise an error when read."""
    lake = Lake.fresh(spark, "t-ledger", history=small_lake)
    responses = read_table(spark, small_lake, "quote_responses")
    unreadable = responses.withColumn("body", F.raise_error(F.lit("a body was read")).cast("string"))
    for module in refresh.MODULES:
        first = refresh.land_responses(lake, responses, module)
        assert first.appended > 0 and first.scanned >= first.appended
        again = refresh.land_responses(lake, unreadable, module)
        assert again == (0, first.errors, first.scanned)

"""Join-based upserts into canonical tables.

Plain Parquet tables have no ``MERGE``, so an upsert is one full outer join of
the target and the source on the key:

* a key only in the target stays as it is;
* a key only in the source is inserted;
* a matched key is updated only when a watched column differs (with NULL
  compared as a sentinel), else the target row stays whole.

The result carries a ``_change`` column (kept, inserted, updated, unchanged)
so a sink can count changes and rewrite only the partitions that changed.
Rerunning with the same source changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.tables import (
    BAR_COLUMNS,
    CANON_DISTRIBUTION_COLUMNS,
    CANON_FUND_COLUMNS,
    CANON_FUNDAMENTAL_COLUMNS,
    FUNDAMENTAL_MEASURES,
    PRICE_VALUES,
)

CHANGE = "_change"
_NO_SENTINEL = object()


def _differs(col: str, sentinel) -> Column:
    t, s = F.col(f"t.{col}"), F.col(f"s.{col}")
    if sentinel is _NO_SENTINEL:
        return ~t.eqNullSafe(s)
    lit = F.lit(sentinel)
    return F.coalesce(t, lit) != F.coalesce(s, lit)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    watched: Mapping[str, object],
    update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``; see the module docstring.

    ``watched`` maps each watched column to the sentinel that stands for NULL
    in the comparison (``None`` for a NULL-safe comparison).  ``update`` maps
    the columns a changed row takes to expressions over ``t.`` (target) and
    ``s.`` (source); columns not named keep the target value.
    """
    key = list(key)
    columns = list(target.columns)
    marked_t = target.withColumn("__in", F.lit(True))
    marked_s = source.select(*columns).withColumn("__in", F.lit(True))
    j = marked_t.alias("t").join(marked_s.alias("s"), key, "full")
    in_t, in_s = F.col("t.__in").isNotNull(), F.col("s.__in").isNotNull()
    changed = None
    for col, sentinel in watched.items():
        d = _differs(col, _NO_SENTINEL if sentinel is None else sentinel)
        changed = d if changed is None else (changed | d)
    if changed is None:
        changed = F.lit(False)
    update = dict(update or {})
    change = (
        F.when(~in_s, F.lit("kept"))
        .when(~in_t, F.lit("inserted"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    out = []
    for c in columns:
        if c in key:
            out.append(F.col(c))
            continue
        new = update.get(c, F.col(f"t.{c}"))
        out.append(
            F.when(~in_t, F.col(f"s.{c}")).when(in_s & changed, new).otherwise(F.col(f"t.{c}")).alias(c)
        )
    return j.select(*out, change.alias(CHANGE))


def change_counts(merged: DataFrame) -> DataFrame:
    """Rows per change kind of an upsert result (one row)."""
    return merged.agg(
        F.count_if(F.col(CHANGE) == "inserted").alias("inserted"),
        F.count_if(F.col(CHANGE) == "updated").alias("updated"),
        F.count_if(F.col(CHANGE) == "unchanged").alias("unchanged"),
        F.count_if(F.col(CHANGE) == "kept").alias("kept"),
    )


def upsert_funds(target: DataFrame, source: DataFrame) -> DataFrame:
    """Golden fund records into canonical funds.

    Watched: name, segment, mandate, cnpj, isin (NULL equal to '') and
    listed.  A changed row takes the new name, segment, mandate and listed;
    cnpj, isin, manager, administrator and ipo_date take the new value unless
    it is NULL.  A change to manager or administrator alone updates nothing.
    """
    watched = {"name": "", "segment": "", "mandate": "", "cnpj": "", "isin": "", "listed": None}
    update = {c: F.col(f"s.{c}") for c in ("name", "segment", "mandate", "listed")}
    update.update({c: F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")) for c in ("cnpj", "isin", "manager", "administrator", "ipo_date")})
    return upsert(target.select(*CANON_FUND_COLUMNS), source.select(*CANON_FUND_COLUMNS), ["ticker"], watched, update)


def upsert_prices(target: DataFrame, source: DataFrame) -> DataFrame:
    """Latest landed bars into canonical prices; open..volume watched with NULL equal to -1."""
    watched = {c: -1 for c in PRICE_VALUES}
    update = {c: F.col(f"s.{c}") for c in PRICE_VALUES}
    return upsert(target.select(*BAR_COLUMNS), source.select(*BAR_COLUMNS), ["ticker", "trade_date"], watched, update)


def upsert_distributions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Distribution events into canonical distributions by event id.

    Watched: amount (NULL equal to -1), payment, record and announce dates,
    and source (NULL equal to '').  A changed event takes every source column.
    """
    watched = {"amount_per_share": -1, "payment_date": None, "record_date": None, "announce_date": None, "source": ""}
    update = {c: F.col(f"s.{c}") for c in CANON_DISTRIBUTION_COLUMNS if c != "event_id"}
    return upsert(
        target.select(*CANON_DISTRIBUTION_COLUMNS), source.select(*CANON_DISTRIBUTION_COLUMNS), ["event_id"], watched, update
    )


def upsert_fundamentals(target: DataFrame, source: DataFrame) -> DataFrame:
    """Combined fundamentals into canonical fundamentals.

    Watched (NULL equal to -1): nav_per_share, pvp, equity_total,
    num_investors and both vacancies.  A changed row takes all nine measures,
    NULLs included; a change only to assets_total, liquidity_90d or
    occupancy_rate updates nothing.
    """
    watched = {c: -1 for c in ("nav_per_share", "pvp", "equity_total", "num_investors", "vacancy_physical", "vacancy_financial")}
    update = {c: F.col(f"s.{c}") for c in FUNDAMENTAL_MEASURES}
    return upsert(
        target.select(*CANON_FUNDAMENTAL_COLUMNS), source.select(*CANON_FUNDAMENTAL_COLUMNS), ["ticker", "as_of"], watched, update
    )

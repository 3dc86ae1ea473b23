"""What changed between two releases of the serving dataset, so that consumers can update instead of reloading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables of a release, their keys, and which key columns are the day and the kind of a change.
RELEASE_KEYS = {
    "funds": ["ticker"],
    "prices": ["ticker", "trade_date"],
    "dividends": ["ticker", "ex_date", "kind"],
    "fundamentals": ["ticker", "as_of"],
}
TOLERANCE = 1e-9


def _same(column: str, kind: T.DataType) -> Column:
    """Whether both sides agree: NULL with NULL only, numbers up to a relative tolerance."""
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    same = old.eqNullSafe(new)
    if isinstance(kind, T.NumericType):
        old, new = old.cast("double"), new.cast("double")
        apart = F.abs(old - new)
        # A distance to infinity or from a NaN is no small one.
        same |= F.coalesce((apart <= TOLERANCE * F.greatest(F.abs(old), F.abs(new))) & (apart < float("inf")), F.lit(False))
    return same


def table_changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys of one table that were added, removed or changed.

    Both sides are usually built by aggregates on the same key, so the join needs no shuffle
    of its own.
    """
    key = RELEASE_KEYS[name]
    values = [field for field in new.schema.fields if field.name not in key]
    joined = (old.withColumn("held", F.lit(True)).alias("old").join(new.withColumn("held", F.lit(True)).alias("new"), key, "full"))
    unchanged = reduce(Column.__and__, [_same(field.name, field.dataType) for field in values], F.lit(True))
    change = (F.when(F.col("old.held").isNull(), "added").when(F.col("new.held").isNull(), "removed").when(~unchanged, "changed"))
    day = F.col(key[1]) if len(key) > 1 else F.lit(None)
    kind = F.col("kind") if "kind" in key else F.lit(None)
    return joined.select(F.lit(name).alias("table_name"), "ticker", day.cast("date").alias("day"), kind.cast("string").alias("kind"),
                         change.alias("change")).where(F.col("change").isNotNull())


def release_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every key whose row differs between two releases: (table_name, ticker, day, kind, change).

    ``old`` and ``new`` map funds, prices, dividends and fundamentals to tables with one row
    per key.  ``change`` is 'added', 'removed' or 'changed'; rows landed again with the same
    values are no change.
    """
    return reduce(DataFrame.unionByName, [table_changes(name, old[name], new[name]) for name in RELEASE_KEYS])

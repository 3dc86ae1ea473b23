"""Latest row per key from append-only tables.

Every raw table is append-only: each run re-lands overlapping windows, so a key
repeats with later ``ingested_at`` values.  The newest whole row per key is
picked with one ``groupBy(key).agg(max(struct(...)))``.  That aggregate is
split into a map-side partial step and a final step, so a hot key (a third of
all rows) is reduced inside every map task before the shuffle and never lands
whole in one task.  Struct comparison is field by field with NULL smallest,
which gives "ordering columns descending, NULL last" as the tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column] = ("ingested_at",),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, ties by the other columns descending.

    ``order`` entries may be column names or expressions (for ascending
    tie-breaks pass a negated or reversed expression).  The returned row is a
    whole input row; nothing is merged across rows.
    """
    key = list(key)
    columns = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in columns if c not in key]
    fields = []
    named = set()
    for i, o in enumerate(order):
        if isinstance(o, str):
            fields.append(F.col(o).alias(o))
            named.add(o)
        else:
            fields.append(o.alias(f"__o{i}"))
    fields += [F.col(c).alias(c) for c in rest if c not in named]
    out = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias(_BEST))
    return out.select(*[F.col(k) for k in key], *[F.col(f"{_BEST}.{c}").alias(c) for c in rest]).select(*columns)

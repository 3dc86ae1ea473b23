"""Schema evolution by adding nullable columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evolve_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Bring ``df`` to ``target`` by adding the missing nullable columns as NULL.

    Existing columns keep their values and types (a column already present is
    never retyped or dropped); columns are ordered as in ``target``, with any
    extra existing columns after them.  Running it again changes nothing.
    """
    have = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in have:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in target.fields}]
    return df.select(*cols, *extra)


def with_added_columns(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """A newer declared schema: the current one plus nullable columns at the end."""
    names = set(schema.fieldNames())
    return T.StructType([*schema.fields, *[T.StructField(f.name, f.dataType, True) for f in fields if f.name not in names]])

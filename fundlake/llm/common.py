"""Helpers shared by the corpus operators: written tables, sorted runs, links and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import scratch_dir, shared_dir


def table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The written table cuts the lineage: work already done is neither repeated by
    a second reader nor lost with an executor.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of two or more rows from batches sorted by ``keys``.

    A group may span batches; groups of one row are passed over.
    """
    rest: pa.Table | None = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        rest = part if rest is None else pa.concat_tables([rest, part])
        cuts = _cuts(rest, keys)
        yield from _groups(rest, cuts[:-1])
        rest = rest.slice(cuts[-2])
    if rest is not None and rest.num_rows:
        yield from _groups(rest, _cuts(rest, keys))


def _cuts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Start of each run of equal keys, and the number of rows."""
    new = np.zeros(max(rows.num_rows - 1, 0), bool)
    for key in keys:
        column = rows.column(key).to_numpy()
        new |= column[1:] != column[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [rows.num_rows]))


def _groups(rows: pa.Table, cuts: np.ndarray) -> Iterator[pa.Table]:
    large = np.flatnonzero(np.diff(cuts) > 1)
    if len(large):
        rows = rows.combine_chunks()
    for k in large:
        yield rows.slice(cuts[k], cuts[k + 1] - cuts[k])


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``left[i]`` and ``right[i]``; a component's label is its lowest position."""
    while len(left):
        a, b = labels[left], labels[right]
        low = np.minimum(a, b)
        apart = a != b
        if not apart.any():
            return labels
        left, right, low = left[apart], right[apart], low[apart]
        labels = labels.copy()
        np.minimum.at(labels, a[apart], low)
        np.minimum.at(labels, b[apart], low)
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (a, b), as (id, component_id).

    Alternates two shuffles that hang every id below its smallest neighbour, until
    each component is a star around its smallest id.  Each pass aggregates before it
    joins, so an id with very many links is split like any skewed join.  Passes are
    checkpointed in the shared folder; no links reach the driver.
    """
    shared_dir(links.sparkSession)
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = links.where("a <> b").select(high, low).distinct().checkpoint()
    state = None
    while True:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            links.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        wide = (both.join(least, "u").where("v > u")
                .select(F.col("v").alias("high"), F.least("u", "m").alias("low")).distinct())
        least = wide.groupBy("high").agg(F.min("low").alias("m"))
        links = (wide.join(least, "high").where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .unionByName(least.select("high", F.col("m").alias("low"))).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(
        links.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct())

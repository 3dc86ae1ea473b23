"""Near-duplicate embeddings by hashing random projections to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import connected_components, join_labels, runs, table

TILE = 1024  # vectors on a side of a compared tile


def _shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin, which lead from any cell to its neighbours."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), signs) in enumerate(product(combinations(range(8), 2), product((-1, 1), repeat=2))):
        pairs[row, [i, j]] = signs
    halves = np.array([signs for signs in product((-0.5, 0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0])
    return np.concatenate((pairs, halves))


NEIGHBOURS = _shortest_vectors()


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(points)
    miss = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(miss[odd]).argmax(axis=1)
    near[odd, worst] += np.where(miss[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points: the better of the even integer points and those moved by one half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(units: np.ndarray, tables: int, probes: int, scale: float, seed: int) -> np.ndarray:
    """64-bit cell keys of unit vectors, tables x (1 + probes) each: the own cell and the nearest neighbouring ones."""
    size, random = units.shape[1], np.random.default_rng(seed)
    mixers = random.integers(1 << 62, size=(tables, 8), dtype=np.int64) * 2 + 1
    found = []
    for mixer in mixers:
        axes = np.linalg.qr(random.standard_normal((max(size, 8), 8)))[0][:size]
        points = units @ axes * (scale * np.sqrt(max(size, 8) / 8))
        own = nearest_e8(points)
        near = np.argpartition(-((points - own) @ NEIGHBOURS.T), probes, axis=1)[:, :probes]
        around = np.concatenate((own[:, None], own[:, None] + NEIGHBOURS[near]), axis=1)
        found.append(((2 * around).astype(np.int64) * mixer).sum(axis=2) ^ mixer[0])
    return np.concatenate(found, axis=1)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cells_of(tables: int, probes: int, scale: float, seed: int) -> Callable:
    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths):
                alike = batch.filter(pa.array(lengths == length))
                keys = cells(_vectors(alike.column(1)), tables, probes, scale, seed)
                yield pa.record_batch([pa.array(np.repeat(alike.column(0).to_numpy(), keys.shape[1])), pa.array(keys.ravel())],
                                      names=["node", "cell"])
    return hash_all


def _tiles(group: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked pairs in a group of one or two parts, tile by tile, cosines in double precision."""
    units, own = _vectors(group.column("unit")), group.column("own").to_numpy()
    a = np.flatnonzero(own == group.column("tile_a")[0].as_py())
    b = np.flatnonzero(own == group.column("tile_b")[0].as_py())
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            left, right = np.nonzero(units[a[i:i + TILE]] @ units[b[j:j + TILE]].T >= least)
            yield a[i + left], b[j + right]


GROUP = ["length", "group", "tile_a", "tile_b"]  # vectors of one length each


def _connect(least: float) -> Callable:
    """Links that connect each cell's similar vectors, a spanning forest of the cell."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, GROUP):
            labels, nodes = np.arange(group.num_rows), group.column("node").to_numpy()
            for left, right in _tiles(group, least):
                labels = join_labels(labels, left, right)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            if len(linked):
                yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], names=["a", "b"])
    return connect


def _count(least: float) -> Callable:
    """Number of vectors that each vector of a component is linked with, copies included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, GROUP):
            links, copies = np.zeros(group.num_rows), group.column("copies").to_numpy()
            for left, right in _tiles(group, least):
                apart = left != right
                links += np.bincount(left[apart], copies[right[apart]], group.num_rows)
                if group.column("tile_a")[0] != group.column("tile_b")[0]:
                    links += np.bincount(right, copies[left], group.num_rows)
            yield pa.record_batch([group.column("node").combine_chunks(), pa.array(links.astype(np.int64))], names=["node", "links"])
    return count


def _in_parts(members: DataFrame, split_at: int) -> DataFrame:
    """Rows sorted by group; a group over ``split_at`` rows is dealt out as pairs of parts."""
    hot = (members.groupBy("length", "group").count().where(F.col("count") > split_at)
           .select("length", "group", F.ceil(F.col("count") / split_at).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return (members.join(hot, ["length", "group"], "left").withColumn("own", F.pmod(F.xxhash64("node"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("tile_a", F.least("own", "other")).withColumn("tile_b", F.greatest("own", "other"))
            .drop("other", "parts").repartition(*GROUP).sortWithinPartitions(*GROUP))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, tables: int = 8, probes: int = 8, scale: float = 3.0,
                           seed: int = 11, split_at: int = 20_000) -> DataFrame:
    """Links between vectors with a cosine of ``least`` or more, and what they connect.

    ``vectors`` holds (vec_id, embedding).  Returns one row per row: vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable, its own included) and
    kept (vec_id = component_id).  Vectors that are null, empty, all zero or hold a null, NaN
    or infinite component link with nothing; others link with vectors of their own length.
    Equal vectors are compared once and count each.  Other columns are not read.

    In each of ``tables`` random projections to eight dimensions, a vector is filed under
    its lattice cell and ``probes`` neighbouring ones; vectors that share a cell are compared
    exactly.  A larger ``scale`` makes cells finer: fewer comparisons, lower recall.  Links
    are then counted exactly within each component, so a pair that no cell holds is still
    found when others connect it.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    # Divided by its greatest component first, a vector of any finite size has a finite length to divide by.
    greatest = F.nullif(F.array_max(F.transform("embedding", F.abs)), F.lit(0.0))
    scaled = vectors.withColumn("scaled", F.transform("embedding", lambda x: x / greatest))
    size = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    sound = scaled.withColumn("size", size).where("size > 0 AND size < double('Infinity')")
    classes = (sound.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"),
                                              F.first("scaled").alias("scaled"), F.first("size").alias("size"))
               .select("node", F.transform("scaled", lambda x: x / F.col("size")).alias("unit"), "copies", "embedding",
                       F.size("embedding").alias("length")))
    classes = table(classes, "vectors")

    filed = classes.select("node", "unit", "length").mapInArrow(_cells_of(tables, probes, scale, seed), "node bigint, cell bigint")
    filed = table(filed.distinct(), "cells")
    shared = filed.groupBy("cell").count().where("count > 1").select("cell")
    members = filed.join(shared, "cell").join(classes, "node").select(F.col("cell").alias("group"), "node", "unit", "length")
    components = table(connected_components(_in_parts(members, split_at).mapInArrow(_connect(least), "a bigint, b bigint")),
                       "components")

    grouped = classes.join(components, classes.node == components.id).select(
        F.col("component_id").alias("group"), "node", "unit", "length", "copies")
    links = (_in_parts(grouped, split_at).mapInArrow(_count(least), "node bigint, links bigint")
             .groupBy("node").agg(F.sum("links").alias("links")))
    found = (classes.join(links, "node", "left").join(components, classes.node == components.id, "left")
             .where("copies > 1 OR links > 0")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))

"""Near-duplicate detection on 64-bit SimHash fingerprints by tiled exact comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import connected_components, join_labels, runs, table

SEED = 42
BANDS = 4
BAND_BITS = 16
CHUNK = 1 << 16  # shingle hashes whose bits are counted at once
TILE = 1024  # fingerprints on a side of a compared tile


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set when over half the shingles' XXH64 have it.

    A-Z are lower-cased, and words are runs without ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + CHUNK], ends[i:i + CHUNK], strict=True)],
                          np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, simhash): each document's fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "simhash"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, simhash bigint")


def near_pairs(hashes: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``radius`` bits, tile by tile.

    Both sides must be sorted by their number of set bits: tiles whose numbers are
    further apart than the radius hold no pair and are skipped.
    """
    counts, other_counts = np.bitwise_count(hashes), np.bitwise_count(others)
    for i in range(0, len(hashes), TILE):
        tile, least, most = hashes[i:i + TILE, None], int(counts[i]), int(counts[i:i + TILE][-1])
        first = np.searchsorted(other_counts, max(least - radius, 0), "left")
        last = np.searchsorted(other_counts, most + radius, "right")
        for j in range(first, last, TILE):
            left, right = np.nonzero(np.bitwise_count(tile ^ others[None, j:min(j + TILE, last)]) <= radius)
            yield left + i, right + j


def _compare(radius: int) -> Callable:
    """Links of each sorted group of fingerprints, reduced to a spanning forest of the group."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["band", "value", "tile_a", "tile_b"]):
            hashes = group.column("simhash").to_numpy().view(np.uint64)
            order = np.argsort(np.bitwise_count(hashes), kind="stable")
            hashes, nodes = hashes[order], group.column("node").to_numpy()[order]
            labels = np.arange(len(nodes))
            if group.column("tile_a")[0] == group.column("tile_b")[0]:
                a = b = labels
            else:
                own = group.column("own").to_numpy()[order] == group.column("tile_a")[0].as_py()
                a, b = np.flatnonzero(own), np.flatnonzero(~own)
            for left, right in near_pairs(hashes[a], hashes[b], radius):
                labels = join_labels(labels, a[left], b[right])
            linked = np.flatnonzero(labels != np.arange(len(nodes)))
            if len(linked):
                yield pa.record_batch([pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], names=["a", "b"])
    return compare


def link_fingerprints(nodes: DataFrame, radius: int, split_at: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``nodes`` holds (simhash, node).  Two fingerprints that differ in fewer bits than there
    are bands agree in one whole band, so only fingerprints with an equal band are tiled
    against each other, and no pair is lost.  A band value with over ``split_at``
    fingerprints is dealt out as pairs of parts, each pair a group of its own; there are at
    most 262,144 band values, which bounds the broadcast table of their sizes.
    """
    if not 0 <= radius < BANDS:
        raise ValueError(f"radius must be from 0 to {BANDS - 1}")
    band = F.posexplode(F.array(*(F.shiftrightunsigned("simhash", BAND_BITS * i).bitwiseAND((1 << BAND_BITS) - 1)
                                  for i in range(BANDS)))).alias("band", "value")
    banded = nodes.select("simhash", "node", band)
    hot = (banded.groupBy("band", "value").count().where(F.col("count") > split_at)
           .select("band", "value", F.ceil(F.col("count") / split_at).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("simhash"), F.coalesce("parts", F.lit(1))).cast("int")
    tiled = (banded.join(F.broadcast(hot), ["band", "value"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
             .select("band", "value", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"),
                     "own", "simhash", "node"))
    keys = ["band", "value", "tile_a", "tile_b"]
    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits)
    and component_id, the smallest doc_id reachable, its own included.  Null and empty texts
    have fingerprint zero and link like any other.  Rows that repeat an id keep their own
    fingerprints.  An empty table gives an empty result.  Other columns are not read.
    """
    prints = table(fingerprints(docs, shingle_words), "simhash")
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    # One id can stand for several fingerprints when rows repeat it, so links run between fingerprints.
    components = connected_components(link_fingerprints(nodes.select("simhash", F.col("simhash").alias("node")), radius))
    groups = nodes.join(components.withColumnRenamed("id", "simhash"), "simhash", "left")
    lowest = groups.where("component_id IS NOT NULL").groupBy("component_id").agg(F.min("node").alias("lowest"))
    groups = (groups.join(lowest, "component_id", "left").where("lowest IS NOT NULL OR copies > 1")
              .select("simhash", F.coalesce("lowest", "node").alias("component")))
    return prints.join(groups, "simhash", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates, all columns as they are."""
    dropped = near_duplicates(docs, shingle_words, radius).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

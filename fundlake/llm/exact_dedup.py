"""Exact deduplication of texts with a sharded cuckoo-filter index of live digests."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 4
MAX_KICKS = 200
INDEX_SCHEMA = "digest binary, keep_id bigint, copies bigint"


class CuckooIndex:
    """Digests of live texts: a cuckoo filter of 16-bit marks in front of the bucketed entries.

    A digest leaves a mark in one of two buckets of the filter, and its entry
    ``[digest, keep_id, copies]`` in the content bucket of its first choice.  A mark
    that matches is only a hint: the whole SHA-256 in the content bucket decides.
    When an insertion finds no free slot, the filter doubles and is filled again from
    the stored digests.
    """

    def __init__(self, buckets: int = 1024) -> None:
        self.size = 0
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = array("H", bytes(2 * SLOTS * buckets))
        self.content: list[list | None] = [None] * buckets

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        home = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, home, (home ^ (mark * 0x5BD1E995)) & self.mask

    def _slot(self, bucket: int, mark: int) -> int:
        """Position of ``mark`` in the bucket (0: a free slot), or -1."""
        start = bucket * SLOTS
        for i in range(start, start + SLOTS):
            if self.marks[i] == mark:
                return i
        return -1

    def find(self, digest: bytes) -> list | None:
        """The live entry of a digest, or None."""
        mark, home, other = self._place(digest)
        if self._slot(home, mark) < 0 and self._slot(other, mark) < 0:
            return None
        return next((entry for entry in self.content[home] or () if entry[0] == digest), None)

    def add(self, digest: bytes, keep_id: int | None, copies: int) -> None:
        """Insert a digest, or count more copies of a live one; the greatest id stays."""
        if entry := self.find(digest):
            if keep_id is not None and (entry[1] is None or keep_id > entry[1]):
                entry[1] = keep_id
            entry[2] += copies
            return
        _, home, _ = self._place(digest)
        self.content[home] = [*(self.content[home] or ()), [digest, keep_id, copies]]
        self.size += 1
        if not self._mark(digest):
            self._grow()

    def remove(self, digest: bytes) -> bool:
        """Delete a live digest with its mark; False if it isn't live."""
        if not (entry := self.find(digest)):
            return False
        mark, home, other = self._place(digest)
        slot = self._slot(home, mark)
        self.marks[slot if slot >= 0 else self._slot(other, mark)] = 0
        self.content[home].remove(entry)
        self.size -= 1
        return True

    def _mark(self, digest: bytes) -> bool:
        mark, home, other = self._place(digest)
        for bucket in (home, other):
            if (slot := self._slot(bucket, 0)) >= 0:
                self.marks[slot] = mark
                return True
        for kick in range(MAX_KICKS):  # move marks to their other bucket until one finds room
            slot = other * SLOTS + kick % SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            other = (other ^ (mark * 0x5BD1E995)) & self.mask
            if (free := self._slot(other, 0)) >= 0:
                self.marks[free] = mark
                return True
        return False

    def _grow(self) -> None:
        entries, buckets = list(self), self.mask + 1
        while True:
            buckets *= 2
            self._reset(buckets)
            for entry in entries:
                _, home, _ = self._place(entry[0])
                self.content[home] = [*(self.content[home] or ()), entry]
            if all(self._mark(entry[0]) for entry in entries):
                return

    def __iter__(self) -> Iterator[list]:
        return (entry for bucket in self.content if bucket for entry in bucket)


def _entries(index: CuckooIndex) -> pa.RecordBatch:
    digests, ids, copies = zip(*index, strict=True) if index.size else ((), (), ())
    return pa.record_batch([pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(copies, pa.int64())],
                           names=["digest", "keep_id", "copies"])


def _fold(flush_at: int | None) -> Callable:
    """Fold rows of (digest, keep_id, copies) through an index; rows without copies delete.

    With ``flush_at`` the index is emitted and started anew at that many digests, which
    bounds memory where a later fold merges the parts.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            for digest, keep_id, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if copies:
                    index.add(digest, keep_id, copies)
                else:
                    index.remove(digest)
            if flush_at and index.size >= flush_at:
                yield _entries(index)
                index = CuckooIndex()
        yield _entries(index)
    return fold


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): the SHA-256 of each text in UTF-8, null counting as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def build_index(docs: DataFrame, rows_per_shard: int = 1_000_000) -> DataFrame:
    """Index of the distinct texts of ``docs``: digest, greatest doc_id and number of copies.

    Each task first folds its own rows, so a text that a third of all rows repeat
    arrives at its shard once per task.  A shard holds at most about
    ``rows_per_shard`` digests (roughly 300 bytes each).
    """
    rows = digests(docs).select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("copies"))
    shards = 1 + docs.count() // rows_per_shard
    parts = rows.mapInArrow(_fold(rows_per_shard // 4), INDEX_SCHEMA)
    shards = max(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return parts.repartition(shards, "digest").mapInArrow(_fold(None), INDEX_SCHEMA)


def remove_texts(index: DataFrame, docs: DataFrame) -> DataFrame:
    """The index without the texts of ``docs``, such as texts taken down in every copy."""
    gone = digests(docs).select("digest", F.lit(None).cast("bigint").alias("keep_id"),
                                F.lit(0).cast("bigint").alias("copies"))
    shards = max(index.rdd.getNumPartitions(), 1)
    return (index.unionByName(gone).repartition(shards, "digest")
            .sortWithinPartitions(F.desc("copies")).mapInArrow(_fold(None), INDEX_SCHEMA))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row stays of each group of equal texts.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, keep_id (greatest doc_id
    of the group), group_size, kept, text_sha256.  Texts are equal when identical byte
    for byte; a null text is an empty text.  Rows that repeat an id and its text are
    counted each, and all of them are kept or dropped together.  An empty table gives an
    empty result.  Other columns of ``docs`` are not read.
    """
    groups = build_index(docs).where("copies > 1").withColumnRenamed("digest", "group_digest")
    keep = F.coalesce("keep_id", "doc_id")
    return (digests(docs).join(groups, F.col("digest") == F.col("group_digest"), "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce(F.col("doc_id") == keep, F.lit(True)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they are."""
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

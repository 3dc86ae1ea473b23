"""How quality filters interact: what each removes in every order, from sorted posting lists of failing documents."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import table

RANGE_IDS = 1 << 16  # a posting list covers the ids of one range, so none is longer than that
COUNTS_SCHEMA = "part string, before int, filter int, removed bigint, good_lost bigint, toxic_lost bigint"


def gallop(ids: list[int], value: int, start: int) -> int:
    """First place from ``start`` on whose id is not below ``value``, in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < value:
        step *= 2
    return bisect_left(ids, value, start + step // 2, min(start + step, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """Ids in any of the sorted lists; stretches that only one list holds are copied whole."""
    heads, places, merged = [(ids[0], i) for i, ids in enumerate(lists) if ids], [0] * len(lists), []
    heapify(heads)
    while heads:
        _, i = heappop(heads)
        ids, start = lists[i], places[i]
        stop = gallop(ids, heads[0][0], start) if heads else len(ids)
        merged += ids[start:stop]
        places[i] = stop = max(stop, start + 1)  # an id that the next list holds too is left to that list
        if stop < len(ids):
            heappush(heads, (ids[stop], i))
    return merged


def difference(ids: list[int], gone: list[int]) -> list[int]:
    """Ids of the first sorted list that the second lacks."""
    kept, at, other = [], 0, 0
    while at < len(ids) and other < len(gone):
        if ids[at] < gone[other]:
            stop = gallop(ids, gone[other], at)
            kept += ids[at:stop]
            at = stop
        else:
            other = gallop(gone, ids[at], other)
            at += other < len(gone) and gone[other] == ids[at]
    return kept + ids[at:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each id range: what each filter removes after any set of others, as counts.

    ``before`` has a bit for each filter already applied.  A row with filter -1 counts the
    range's documents.  Rows that would count nothing are left out.
    """
    for batch in batches:
        rows = []
        for part, every, good, toxic, *fails in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            rows.append((part, 0, -1, len(every), 0, 0))
            marked = [[difference(ids, difference(ids, some)) for some in (good, toxic)] for ids in fails]
            for before in range(1 << len(fails)):
                gone = union([ids for i, ids in enumerate(fails) if before >> i & 1])
                for i, ids in enumerate(fails):
                    if not before >> i & 1 and (removed := len(difference(ids, gone))):
                        rows.append((part, before, i, removed, *(len(difference(some, gone)) for some in marked[i])))
        if rows:
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                  names=["part", "before", "filter", "removed", "good_lost", "toxic_lost"])


def mark_repeats(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` (doc_id, digest, ...) with one more boolean column: a smaller doc_id has the same digest.

    Each digest is reduced to its smallest id before the shuffle; only digests that several
    rows share are joined back, and adaptive execution splits that join where one digest is hot.
    """
    firsts = (docs.groupBy(F.col("digest").alias("shared")).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("holders"))
              .where("holders > 1").drop("holders"))
    repeats = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias(name)
    return docs.join(firsts, docs.digest == firsts.shared, "left").select(*docs.columns, repeats)


def posting_lists(docs: DataFrame, names: list[str]) -> DataFrame:
    """Per part and id range, the sorted ids of all, good, toxic and each filter's failing documents."""
    lists = {"every": F.lit(True), "good": F.col("good"), "toxic": F.col("toxic"), **{name: F.col(name) for name in names}}
    return (docs.groupBy("part", F.floor(F.col("doc_id") / RANGE_IDS).alias("id_range"))
            .agg(*(F.sort_array(F.collect_set(F.when(held, F.col("doc_id")))).alias(name) for name, held in lists.items()))
            .drop("id_range"))


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column, labels: DataFrame,
                  repeats: str, digest: Column) -> DataFrame:
    """What each filter removes, and loses, in every order in which the filters can be applied.

    ``filters`` maps one-letter names to conditions under which a document fails.  One more
    filter, named ``repeats``, comes after them: it fails documents whose ``digest`` a smaller
    doc_id has too, in any part and whether removed or not.  ``labels`` holds (doc_id, quality,
    toxic); a document is good or toxic if any of its rows says 1.

    Returns one row per part (null becomes the empty string), filter_order and step, with counts
    of the part's documents: kept after the step, removed by it, redundant (failing its filter but
    removed before), unique_fails (failing no other filter), good_lost and toxic_lost (good or toxic
    among the removed), and shapley (the filter's removals summed over all orders).

    Documents are told apart by doc_id: rows that repeat an id within a part count once and fail
    what any of them fails; rows with a null id are left out, and a condition that gives null is
    not failed.  An empty table gives an empty result.  A part may hold most documents: its posting
    lists are cut by id range, and only counts are brought together.
    """
    checks = [F.coalesce(failed, F.lit(False)).alias(name) for name, failed in filters.items()]
    checked = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), digest.alias("digest"), *checks)
    marked = mark_repeats(table(checked, "filter-checks"), repeats)
    judged = labels.groupBy(F.col("doc_id").alias("judged_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = marked.join(judged, marked.doc_id == judged.judged_id, "left")
    names = [*filters, repeats]
    counts = (posting_lists(marked, names).mapInArrow(_count, COUNTS_SCHEMA)
              .groupBy("part", "before", "filter").agg(*(F.sum(c).alias(c) for c in ("removed", "good_lost", "toxic_lost"))))
    return _by_order(table(counts, "filter-counts"), names)


def _by_order(counts: DataFrame, names: list[str]) -> DataFrame:
    """Spread the counts of each part over all orders of the filters."""
    steps = [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), i)
             for order in permutations(range(len(names))) for step, i in enumerate(order)]
    numbered = counts.sparkSession.createDataFrame(
        [(at, *step) for at, step in enumerate(steps)], "at int, filter_order string, step int, before int, filter int")
    parts = counts.where("filter < 0").select("part", F.col("removed").alias("documents"))
    rows = (parts.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))))
            .join(F.broadcast(numbered), "at").join(counts.where("filter >= 0"), ["part", "before", "filter"], "left")
            .fillna(0, ["removed", "good_lost", "toxic_lost"]))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    same_filter = Window.partitionBy("part", "filter")
    failing = F.max(F.when(F.col("step") == 1, F.col("removed"))).over(same_filter)
    return rows.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (failing - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(same_filter).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(same_filter).alias("shapley"))

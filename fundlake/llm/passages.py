"""Removal of passages that recur across documents, located by sharded Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_WINDOWS = 1 << 19  # windows that one shard confirms
FLUSH_WINDOWS = 1 << 20  # windows that a task gathers before it sends them
DOCS_PER_AUTOMATON = 256
WORDS_AT_ONCE = 1 << 16
_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < size:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def _smallest_near(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = np.minimum(values[:-step], values[step:]), span + step
    return values


def window_hashes(words: list[bytes], width: int, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every run of ``width`` words, and with ``places`` a number that tells its shard.

    Equal runs have equal hashes and places wherever they stand.  The place is the smallest
    hash of a shorter run inside, which neighbouring runs mostly share, so that a long passage
    goes to few shards.
    """
    found, near, short = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], width // 2 + 1
    for at in range(0, len(words) - width + 1, WORDS_AT_ONCE):
        part = words[at:at + WORDS_AT_ONCE + width - 1]
        text = np.frombuffer(b" ".join(part), np.uint8)
        power, inverse = _tables(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[text] * power[:len(text)], out=sums[1:])
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        from_start, to_end, scale = sums[starts], sums[ends], inverse[starts]
        found.append((to_end[width - 1:] - from_start[:len(part) - width + 1]) * scale[:len(part) - width + 1])
        if places:
            inside = (to_end[short - 1:] - from_start[:len(part) - short + 1]) * scale[:len(part) - short + 1]
            near.append(_smallest_near(inside, width - short + 1) * np.uint64(BASE) >> np.uint64(24))
    return np.concatenate(found), np.concatenate(near)


def _rows(keys: np.ndarray, docs: np.ndarray, windows: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    """A row for each key: its entries packed as bytes; ``firsts`` may be left out."""
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [docs[order], windows[order], firsts[order] if len(firsts) else firsts]
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
    packed = [pa.array([c[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for c in columns]
    return pa.record_batch([pa.array(keys[cuts[:-1]].astype(np.int64)), *packed], names=["shard", "docs", "windows", "firsts"])


def _smallest_holder(docs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each entry, the smallest document among those with its window."""
    order = np.argsort(windows)
    ordered = windows[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(windows), 1), bool), ordered[1:] != ordered[:-1])))
    firsts = np.empty_like(docs)
    if len(docs):
        firsts[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff([*starts, len(docs)]))
    return firsts


def _gather(width: int, shards: int) -> Callable:
    """Windows of each task's documents, sent to the shard that confirms them.

    A window that several documents of a task share is sent once, with the smallest of them;
    for the others it is confirmed at once.  So even a passage that a third of all documents
    hold reaches its shard only once per task and flush.  What is confirmed already is grouped
    by document, not by passage.  Windows that only overlap a common passage differ by document
    and still meet in the shard of the run they share.
    """
    def send(ids: list[int], found: list[tuple]) -> Iterator[pa.RecordBatch]:
        windows, places = map(np.concatenate, zip(*found, strict=True))
        docs = np.repeat(np.array(ids, np.int64), [len(own) for own, _ in found])
        firsts = _smallest_holder(docs, windows)
        owner, first = places % np.uint64(shards), docs == firsts
        # Entries stay in order of document, so that only the windows take room in the shuffle.
        yield _rows(owner[first], docs[first], windows[first], firsts[:0])
        later = docs[~first]
        yield _rows(np.uint64(shards) + later.astype(np.uint64) % np.uint64(shards), later, windows[~first], firsts[~first])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                windows = window_hashes((text.as_py() or "").encode("utf-8", "replace").split(), width, places=True)
                if doc_id is not None and len(windows[0]):
                    ids.append(doc_id)
                    found.append(windows)
                    size += len(windows[0])
                if size >= FLUSH_WINDOWS:
                    yield from send(ids, found)
                    ids, found, size = [], [], 0
        if found:
            yield from send(ids, found)
    return gather


def _confirm(shards: int) -> Callable:
    """Per document: windows that a document with a smaller id holds too, and that id."""
    def confirm(group: pa.Table) -> pa.Table:
        docs, windows, firsts = (np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
                                 for name, kind in (("docs", np.int64), ("windows", np.uint64), ("firsts", np.int64)))
        if group.column("shard")[0].as_py() < shards:
            firsts = _smallest_holder(docs, windows)
        later = firsts < docs
        rows = _rows(docs[later], docs[later], windows[later], firsts[later])
        return pa.table([rows.column(0), rows.column(2), rows.column(3)], names=["of_doc", "windows", "firsts"])
    return confirm


class _Letters(dict):
    """A character of its own for each word, leaving out zero and the surrogates."""

    def __missing__(self, word: bytes) -> str:
        number = 1 + len(self) % 0x10F7FE
        self[word] = letter = chr(number if number < 0xD800 else number + 0x800)
        return letter


def _clean(docs: list[tuple], width: int) -> Iterator[list[bytes]]:
    """Words that each of (doc_id, words, windows, firsts) keeps.

    Compiles the passages confirmed for these documents to one automaton, each word being one
    character, and streams the documents that hold any of them through it.
    """
    letters, automaton, streams = _Letters(), ahocorasick.Automaton(), []
    for _, words, windows, firsts in docs:
        if not len(windows):
            streams.append("")
            continue
        order = np.argsort(windows)
        windows, firsts = windows[order], firsts[order]
        hashes, _ = window_hashes(words, width)
        place = np.minimum(np.searchsorted(windows, hashes), len(windows) - 1)
        held = np.flatnonzero(windows[place] == hashes)
        stream = "".join([letters[word] for word in words])
        streams.append(stream)
        for start, first in zip(held.tolist(), firsts[place[held]].tolist(), strict=True):
            passage = stream[start:start + width]
            automaton.add_word(passage, min(first, automaton.get(passage, first)))
    automaton.make_automaton()
    for (doc_id, words, *_), stream in zip(docs, streams, strict=True):
        ends = [end for end, first in automaton.iter(stream) if first < doc_id] if stream else []
        if ends:
            depth = np.bincount(np.array(ends) + 1 - width, minlength=len(words) + 1) - np.bincount(
                np.array(ends) + 1, minlength=len(words) + 1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield words


def _remove(width: int) -> Callable:
    """Clean documents block by block."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_AUTOMATON):
                part = batch.slice(at, DOCS_PER_AUTOMATON)
                docs = [(doc_id, (text.as_py() or "").encode("utf-8", "replace").split(),
                         np.frombuffer(b"".join(windows.as_py() or ()), np.uint64),
                         np.frombuffer(b"".join(firsts.as_py() or ()), np.int64))
                        for doc_id, text, windows, firsts in zip(part.column(0).to_pylist(), *part.columns[1:], strict=True)]
                rows = [(len(words), len(words) - len(kept), b" ".join(kept).decode())
                        for (_, words, *_), kept in zip(docs, _clean(docs, width), strict=True)]
                yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows, strict=True))],
                                      names=["doc_id", "n_words", "n_removed", "kept_text"])
    return remove


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds too.

    A passage is any run of ``width`` or more words (parted by ASCII white space) that also
    occurs in another document; windows are judged on the texts as given.  Returns one row
    per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and kept_text, the words
    left joined by one space.  Null, empty and short texts lose nothing, and neither do
    passages repeated only inside one document.  Other columns are not read.

    Rows that repeat an id are cleaned one by one and never count as earlier than each other.

    Recurring windows are confirmed by their 64-bit hashes in shards of bounded size.  A window
    meets only the half million or so of its shard, so that among 10^13 windows less than one
    clash is to be expected.  The texts are then joined with what was confirmed for them, and each block of documents is streamed
    through an automaton of the passages that concern it.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + characters // (6 * SHARD_WINDOWS)
    gathered = docs.mapInArrow(_gather(width, shards), "shard bigint, docs binary, windows binary, firsts binary")
    confirmed = (gathered.groupBy("shard").applyInArrow(_confirm(shards), "of_doc bigint, windows binary, firsts binary")
                 .groupBy("of_doc").agg(F.collect_list("windows").alias("windows"), F.collect_list("firsts").alias("firsts")))
    joined = docs.join(confirmed, docs.doc_id == confirmed.of_doc, "left").drop("of_doc")
    return joined.mapInArrow(_remove(width), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")

"""Periodic runs in texts: stretches of words that repeat themselves, found through a grammar of the words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 18
LONGEST_NAMED = 12  # runs of up to 2^12 words get a number of their own
LEAST_REPEATS = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Grammar:
    """Re-Pair: the pair of symbols that occurs most is replaced by a new symbol, until none occurs twice.

    ``parts`` are (start, end) of independent stretches of ``words``; no pair reaches across
    them.  What is left of each stretch is joined pairwise, so that every stretch has one root.
    Node i stands for ``size[i]`` words, occurs first at ``at[i]`` and consists of the nodes
    ``left[i]`` and ``right[i]``; words themselves are negative.
    """

    def __init__(self, words: list[int], parts: list[tuple[int, int]]) -> None:
        self.left: list[int] = []
        self.right: list[int] = []
        self.size: list[int] = []
        self.at: list[int] = []
        total = parts[-1][1]
        self.symbols = [-1 - word for word in words]
        self.after = list(range(1, total + 1))
        self.before = list(range(-1, total - 1))
        for start, end in parts:
            self.before[start], self.after[end - 1] = -1, total
        self._replace_pairs(total)
        self.roots = [self._join([*self._rest(start, total)]) for start, _ in parts]

    def _width(self, symbol: int) -> int:
        return self.size[symbol] if symbol >= 0 else 1

    def _add(self, left: int, right: int, at: int) -> int:
        self.left.append(left)
        self.right.append(right)
        self.size.append(self._width(left) + self._width(right))
        self.at.append(at)
        return len(self.left) - 1

    def _replace_pairs(self, total: int) -> None:
        symbols, after, before = self.symbols, self.after, self.before
        places: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, following in enumerate(after):
            if following < total:
                places[symbols[at], symbols[following]].append(at)
        queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
        heapify(queue)
        while queue:
            claimed, pair = heappop(queue)
            first, second = pair
            found = [at for at in places.pop(pair, ()) if symbols[at] == first and after[at] < total and symbols[after[at]] == second]
            if len(found) < 2:
                continue
            if len(found) < -claimed:  # others were replaced since; wait for its turn
                places[pair] = found
                heappush(queue, (-len(found), pair))
                continue
            new, changed = self._add(first, second, found[0]), set()
            for at in found:
                gone = after[at]
                if symbols[at] != first or gone >= total or symbols[gone] != second:
                    continue  # overlaps the one before, as in "a a a"
                symbols[at], symbols[gone] = new, None
                following, previous = after[gone], before[at]
                after[at] = following
                if following < total:
                    before[following] = at
                    places[new, symbols[following]].append(at)
                    changed.add((new, symbols[following]))
                if previous >= 0:
                    places[symbols[previous], new].append(previous)
                    changed.add((symbols[previous], new))
            for other in changed:
                if len(places[other]) > 1:
                    heappush(queue, (-len(places[other]), other))

    def _rest(self, at: int, total: int) -> Iterator[tuple[int, int]]:
        while at < total:
            yield self.symbols[at], at
            at = self.after[at]

    def _join(self, row: list[tuple[int, int]]) -> int:
        while len(row) > 1:
            odd = row[len(row) & ~1:]
            row = [(self._add(left, right, at), at) for (left, at), (right, _) in zip(row[::2], row[1::2], strict=False)] + odd
        return row[0][0]


class SameWords:
    """Tells how many words from (or up to) two places are equal, for many places at once.

    Every run of 1, 2, 4, ... words has a number, equal for equal runs, so no texts are compared.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.numbers = [words.astype(np.int64)]
        for k in range(min(LONGEST_NAMED, max(len(words).bit_length() - 1, 0))):
            last = self.numbers[-1]
            pairs = last * (last.max() + 2)
            pairs[:-(1 << k)] += last[1 << k:] + 1
            self.numbers.append(np.unique(pairs, return_inverse=True)[1])

    def count(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on (with ``back``: before them), at most ``room``."""
        same = np.zeros(len(a), np.int64)
        top = len(self.numbers) - 1
        still = np.arange(len(a))
        while len(still):  # the longest step as often as it fits
            still = still[self._equal(top, a[still], b[still], same[still], room[still], back)]
            same[still] += 1 << top
        for k in reversed(range(top)):
            same += self._equal(k, a, b, same, room, back).astype(np.int64) << k
        return same

    def _equal(self, k: int, a: np.ndarray, b: np.ndarray, same: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        fits = same + (1 << k) <= room
        move = np.where(fits, -same - (1 << k) if back else same, 0)
        last = len(self.numbers[k]) - 1
        return fits & (self.numbers[k][np.minimum(a + move, last)] == self.numbers[k][np.minimum(b + move, last)])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the given ranges, and the number of the range each is from."""
    sizes = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def _crossing(grammar: Grammar, words: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs inside each node that cross the border of its two parts: (node, start, end, period), start within the node.

    Such a run repeats at least 2/3 of its words one period on, so a third of ``least`` words
    right before or right after the border occur again a period away, on one side or the other.
    """
    nodes = np.flatnonzero(np.array(grammar.size) >= least)
    low = np.array(grammar.at)[nodes]
    high = low + np.array(grammar.size)[nodes]
    border = low + np.array([grammar._width(grammar.left[node]) for node in nodes.tolist()], np.int64)
    same, gram = SameWords(words), (least // LEAST_REPEATS).bit_length() - 1
    numbers, span, size = same.numbers[gram], 1 << gram, len(words)
    places = np.sort(numbers * size + np.arange(size))  # by number, then place
    found = []
    for anchor in (border, border - span):
        held = np.flatnonzero((anchor >= low) & (anchor + span <= high))
        of = numbers[anchor[held]] * size
        where, owner = _ranges(np.searchsorted(places, of + low[held]), np.searchsorted(places, of + high[held] - span, "right"))
        owner = held[owner]
        found.append((owner, anchor[owner], places[where] % size))
    node, a, b = map(np.concatenate, zip(*found, strict=True))
    node, a, b = node[a != b], np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
    start = a - same.count(a, b, a - low[node], back=True)
    end = b + same.count(a, b, high[node] - b)
    period = b - a
    long = end - start >= np.maximum(least, LEAST_REPEATS * period)
    node, start, end, period = node[long], start[long], end[long], period[long]
    order = np.lexsort((period, end, start, node))  # of several periods of one stretch, the smallest counts
    node, start, end, period = node[order], start[order], end[order], period[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return nodes[node[new]], (start - low[node])[new], (end - low[node])[new], period[new]


def find_runs(words: np.ndarray, parts: list[tuple[int, int]], least: int) -> np.ndarray:
    """Maximal runs in the stretches ``parts`` of ``words``: rows of (start, end, period) by start, then period."""
    grammar = Grammar(words.tolist(), parts)
    node, start, end, period = _crossing(grammar, words, least)
    held: dict[int, list[int]] = defaultdict(list)
    for i, owner in enumerate(node.tolist()):
        held[owner].append(i)
    leads = [False] * len(grammar.left)  # whether a node or one below it holds runs
    for i, (left, right) in enumerate(zip(grammar.left, grammar.right, strict=True)):
        leads[i] = i in held or (left >= 0 and leads[left]) or (right >= 0 and leads[right])
    places: dict[int, list[int]] = defaultdict(list)  # where each node stands in the derivation
    for root, (at, _) in zip(grammar.roots, parts, strict=True):
        places[root].append(at)
    runs = []
    for i in reversed(range(len(leads))):
        if leads[i] and (here := places.pop(i, None)):
            left, right = grammar.left[i], grammar.right[i]
            if left >= 0 and leads[left]:
                places[left] += here
            if right >= 0 and leads[right]:
                places[right] += [at + grammar._width(left) for at in here]
            for run in held.get(i, ()):
                runs += [(int(period[run]), at + int(start[run]), at + int(end[run])) for at in here]
    return _maximal(np.array(runs, np.int64).reshape(-1, 3))


def _maximal(runs: np.ndarray) -> np.ndarray:
    """Of runs (period, start, end), those inside no other of their period, and the smallest period of each stretch."""
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 0]))]
    kept, last, reach = [], -1, 0
    for i, (period, _, end) in enumerate(runs.tolist()):
        if period != last or end > reach:
            kept.append(i)
            last, reach = period, end
    runs = runs[kept][:, [1, 2, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeating(words: np.ndarray, owner: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of one document in which every few words in a row occur again there; only they can hold runs."""
    span = 1 << (least // LEAST_REPEATS).bit_length() - 1
    if len(words) < least:
        return []
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    width = 1
    while width < span:
        mixed = (mixed[:-width] ^ (mixed[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[width:]
        width *= 2
    order = np.argsort(mixed)
    equal = mixed[order[1:]] == mixed[order[:-1]]
    again = np.zeros(len(mixed) + 2, bool)
    again[1 + order[1:][equal]] = again[1 + order[:-1][equal]] = True
    again[1:-1] &= owner[span - 1:] == owner[:len(mixed)]
    edges = np.flatnonzero(again[1:] != again[:-1])
    return [(a, b + span - 1) for a, b in edges.reshape(-1, 2).tolist() if b + span - 1 - a >= least]


def _runs_of(docs: list[list[bytes]], least: int) -> list[list[tuple[int, int, int]]]:
    """For each document's words its runs as (start, length, period)."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((numbers[word] for own in docs for word in own), np.int64)
    ends = np.cumsum([len(own) for own in docs])
    owner = np.repeat(np.arange(len(docs)), [len(own) for own in docs])
    found: list[list[tuple[int, int, int]]] = [[] for _ in docs]
    if stretches := _repeating(words, owner, least):
        sizes = np.array([b - a for a, b in stretches])
        close = np.cumsum(sizes + 1)  # each stretch ends with a number of its own, so nothing runs on into the next
        joined = np.concatenate([part for i, (a, b) in enumerate(stretches) for part in (words[a:b], [len(numbers) + i])])
        parts = list(zip((close - sizes - 1).tolist(), (close - 1).tolist(), strict=True))
        for start, end, period in find_runs(joined, parts, least).tolist():
            stretch = int(np.searchsorted(close, start, "right"))
            first = stretches[stretch][0] + start - parts[stretch][0]
            doc = int(owner[first])
            found[doc].append((first - int(ends[doc]) + len(docs[doc]), end - start, period))
    return found


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without the repeats of any run, joined by one space."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _finder(least: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        docs: list[list[bytes]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                docs.append((text.as_py() or "").encode().split())
                size += len(docs[-1])
                if size >= WORDS_AT_ONCE:
                    yield _rows(ids, docs, least)
                    ids, docs, size = [], [], 0
        if ids:
            yield _rows(ids, docs, least)
    return find


def _rows(ids: list[int | None], docs: list[list[bytes]], least: int) -> pa.RecordBatch:
    runs = _runs_of(docs, least)
    named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
    texts = pa.array([_collapse(*pair) for pair in zip(docs, runs, strict=True)], pa.binary()).cast(pa.string())
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array([len(own) for own in docs], pa.int64()),
                            pa.array(named, pa.list_(RUN)), texts], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """Stretches of at least ``least`` words (6 or more) that repeat a period three times or more, and the text without the repeats.

    Words are parted by ASCII white space.  A run is as long as its period holds on both sides,
    and its period is the smallest one.  Returns one row per row of ``docs`` (doc_id, text):
    doc_id, n_words, runs (start counted in words from 0, length, period; by start, then period)
    and collapsed, the words joined by one space, each run keeping its first period only.

    Null and empty texts have no words and no runs; repeated rows give a row each; an empty table
    gives an empty result.  Texts are read whole, however long.  Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_finder(least), SCHEMA)


def with_digests(found: DataFrame) -> DataFrame:
    """Per document of :func:`periodic_runs` its most repetitive run and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest ratio of length to period, compared exactly; of
    equal ones the first in order of start and period.  Its columns are null without a run.
    """
    def more(best: Column, run: Column) -> Column:
        return F.when(run.length * best.period > best.length * run.period, run).otherwise(best)

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))

    return (found.withColumn("best", F.aggregate("runs", F.get("runs", F.lit(0)), more))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))

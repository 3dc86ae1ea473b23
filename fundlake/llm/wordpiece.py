"""Token counts by greedy longest match, in one pass over each word without building pieces."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORD_START = "▁"
CACHE_WORDS = 500_000


class LongestMatchCounter(dict):
    """Number of pieces that greedy longest match splits a word into.

    A trie of the vocabulary, in which pieces that begin a word start with a mark.  Where
    the trie can't read on, a node's failure link leads to the node for what is left once
    the longest matches so far are popped, and the node knows how many those are.  Each
    character is thus read once.  Counts of words seen before are looked up.  A word with a
    part that no piece matches counts as one unknown piece, written as -1.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        whole = set()
        for piece in filter(None, pieces):
            node = 0
            for char in piece:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            whole.add(node)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if node in whole:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                popped, back = self.popped[parent], self.fail[parent]
                while back >= 0 and char not in self.next[back]:
                    popped, back = popped + self.popped[back], self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.next[back][char], popped

    def count(self, word: str) -> int:
        node, count = 0, 0
        for char in WORD_START + word:
            while char not in self.next[node]:
                count, node = count + self.popped[node], self.fail[node]
                if node < 0:
                    return -1
            node = self.next[node][char]
        while node:
            count, node = count + self.popped[node], self.fail[node]
            if node < 0:
                return -1
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = self[word] = self.count(word)
        return found


def model_pieces(model: bytes) -> list[str]:
    """The ordinary pieces of a SentencePiece model file, given by its content."""
    loaded = SentencePieceProcessor(model_proto=model)
    return [loaded.id_to_piece(i) for i in range(loaded.vocab_size())
            if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]


_counters: dict[int, LongestMatchCounter] = {}


def _counter(model: bytes) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if hash(model) not in _counters:
            _counters[hash(model)] = LongestMatchCounter(model_pieces(model))
        counter = _counters[hash(model)]
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                counts = list(map(counter.__getitem__, (text.as_py() or "").split()))
                unknown = counts.count(-1)
                rows[:, i] = len(counts), sum(counts) + 2 * unknown, unknown
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], names=["doc_id", "n_words", "n_tokens", "n_unknown"])
    return count


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Greedy word-piece length of every whole text.

    ``model`` is the content of a SentencePiece model file, whose pieces are the vocabulary.
    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words (parted by white
    space), n_tokens and n_unknown (words that count as one unknown piece).  Null and empty
    texts have none.  Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _counter(model), "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint")

"""Token-id files: frequency-ranked ids in byte-aligned coding with separate control bytes."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEGMENT_TOKENS = 1 << 21  # a segment ends with the document that reaches this many ids
CACHE_WORDS = 600_000
SIGNS = b".,!?*#$%&;:"  # always parted from a letter or digit before them
PLAIN_BELOW = "\u0130"  # Latin letters below it have one composed form and one lower-case letter
# Byte-level vocabularies spell a byte as its Latin-1 character if that one prints, else as the next free one from 256.
_UNPRINTED = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = dict(zip(_UNPRINTED, range(256, 256 + len(_UNPRINTED)), strict=True))
SEGMENT_SCHEMA = ("part int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
                  "ranked array<int>, control binary, data binary")

# For each control byte, the number of data bytes of its four values.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values: two control bits tell a value's 1 to 4 data bytes."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    quads = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    return (quads << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, size: int) -> np.ndarray:
    """The ``size`` values that :func:`pack` wrote: widths by table lookup, then one gather per byte."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:size]
    starts = np.cumsum(widths, dtype=np.int64) - widths
    source = np.frombuffer(data + bytes(3), np.uint8)
    values = source[starts].astype(np.uint32)
    for i in (1, 2, 3):
        wide = np.flatnonzero(widths > i)
        values[wide] |= source[starts[wide] + i].astype(np.uint32) << np.uint32(8 * i)
    return values


class WordIds(dict):
    """Ids (32-bit integers, as bytes) of words parted by white space, looked up when seen before.

    Only for byte-level tokenizers that lower-case, drop white space and never join
    characters across it, so that a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.whole = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(SIGNS)
        if core != word and core.decode()[-1:].isalnum():
            ids = self[core] + self[word[len(core):]]
        else:
            ids = array("i", self._look_up(word)).tobytes()
        self[word] = ids
        return ids

    def _look_up(self, word: bytes) -> list[int]:
        text = word.decode()
        if text.isalpha() and max(text) < PLAIN_BELOW:  # nothing to compose or part
            spelled = text.lower()
            if not word.isascii():
                spelled = spelled.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return [token.id for token in self.whole.model.tokenize(spelled)]
        if "<|" in text:  # may hold a special token, which only the whole tokenizer finds
            return self.whole.encode(text, add_special_tokens=False).ids
        parts = self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))
        return [token.id for part, _ in parts for token in self.whole.model.tokenize(part)]

    def encode(self, text: str) -> bytes:
        if len(self) > CACHE_WORDS:
            self.clear()
        raw = text.encode("utf-8", "replace")
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


_words: dict[int, WordIds] = {}


def _segment(parts: list[bytes], docs: list[int], before: int) -> pa.RecordBatch:
    """One row: the documents' ids replaced by their rank of frequency in the segment, and the ids in order of rank."""
    ids = np.frombuffer(b"".join(parts), np.intc)
    lengths = [len(part) // ids.itemsize for part in parts]
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    control, data = pack(ranks[ids])
    row = {"part": TaskContext.get().partitionId(), "before": before, "n_tokens": len(ids), "doc_ids": docs,
           "lengths": lengths, "ranked": ranked.tolist(), "control": control, "data": data}
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()),
             pa.binary(), pa.binary())
    return pa.record_batch([pa.array([v], kind) for v, kind in zip(row.values(), kinds, strict=True)], names=list(row))


def _writer(tokenizer: str, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words.setdefault(hash(tokenizer), WordIds(tokenizer))
        end = array("i", [end_id]).tobytes()
        parts, docs, size, before = [], [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                parts.append(words.encode(text.as_py() or "") + end)
                docs.append(doc_id)
                size += len(parts[-1]) // len(end)
                if size >= SEGMENT_TOKENS:
                    yield _segment(parts, docs, before)
                    parts, docs, size, before = [], [], 0, before + size
        if parts:
            yield _segment(parts, docs, before)
    return write


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizers JSON file; ``end_id`` closes each document,
    so null and empty texts have one id.  A file holds segments of whole documents; each has
    its own table of ids by frequency, so that most ids take one byte.  Segments are rows of
    Parquet files, which Spark commits whole even when executors are lost.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(tokenizer, end_id), SEGMENT_SCHEMA).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            cell = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
            ids = np.array(cell["ranked"].values, "<u4")[
                unpack(cell["control"].as_py(), cell["data"].as_py(), cell["n_tokens"].as_py())]
            lengths = np.array(cell["lengths"].values)
            ends = np.cumsum(lengths)
            texts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends, strict=True)]
            yield pa.record_batch([cell["doc_ids"].values, pa.array(cell["before"].as_py() + ends - lengths),
                                   pa.array(lengths), pa.array(texts, pa.binary())],
                                  names=["doc_id", "start", "n_tokens", "token_ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, start, n_tokens and token_ids.

    ``start`` counts the ids of all documents before; ``token_ids`` are little-endian
    unsigned 32-bit integers.  The offsets come from one total per written file.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    placed = segments.join(F.broadcast(offsets), "part").withColumn("before", F.col("before") + F.col("offset"))
    return placed.drop("part", "offset").mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")

"""SentencePiece encoding and decoding by shortest paths through a weighted transducer."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"  # stands for a space inside pieces
CACHE_ENTRIES = 200_000  # spans of each of two generations
FALLBACK_COST = 1e6
LETTERS = "A-Za-zÀ-ɏ"
SPANS = f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}\n{LETTERS}]+|{SPACE}+|\n"
BORDER = f"[^{SPACE}]{SPACE}|[{LETTERS}][^{LETTERS}]|[^{SPACE}{LETTERS}][{LETTERS}]|.\n|\n."


class PieceTransducer:
    """A SentencePiece model compiled to a weighted finite-state transducer.

    Its arcs read a normalised character string and write piece ids; an arc costs the
    negative score of its piece, and a character without a piece is read by an arc that
    writes its UTF-8 bytes.  Encoding composes the transducer with the text and takes the
    path of least total cost.

    In a unigram model any two pieces may follow each other.  In a BPE model a piece may
    follow another only when merging their joint characters gives back just these two,
    so one single path remains, which is the one that merging takes.
    """

    def __init__(self, model: bytes) -> None:
        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces:
            raise ValueError("only models with identity normalisation and escaped spaces can be compiled")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        kind = ModelProto.SentencePiece
        self.bigram = proto.trainer_spec.model_type == 2  # BPE
        self.arcs = {p.piece: (i, -p.score) for i, p in enumerate(proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        self.written = [b"" if p.type == kind.CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE
                        else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.written[self.unknown] = " ⁇ ".encode()
        # Where no piece reaches across a border between two kinds of characters, no path needs to either.
        apart = not any(re.search(BORDER, piece) for piece in self.arcs)
        self.spans = re.compile(SPANS if apart else r"(?s).+")
        self.begun = dict.fromkeys((piece[:n] for piece in self.arcs for n in range(1, len(piece))), ()) | self.arcs
        self.halves: dict[str, tuple[str, str]] = {}
        self.follows: dict[str, dict[str, bool]] = {}
        self.cache: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return ((SPACE if self.prefix else "") + text.replace(" ", SPACE)) if text else ""

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a BPE piece; ("", "") if merging never gives it, None for a character."""
        if len(piece) < 2:
            return None
        if piece not in self.halves:
            parts, last = list(piece), ("", "")
            while len(parts) > 1:
                cost, i = min(((self.arcs[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                               if a + b in self.arcs), default=(0, -1))
                if i < 0:
                    last = ("", "")
                    break
                last = (parts[i], parts[i + 1])
                parts[i:i + 2] = ["".join(last)]
            self.halves[piece] = last
        return self.halves[piece]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both BPE pieces gives back just these two.

        Takes the merges of both sides back, the latest first.  If what then meets at the
        border could have merged before the merge taken back last, the border would be gone.
        """
        latest, of_right = float("inf"), False
        while True:
            joint = self.arcs.get(left + right)
            if joint and (joint[1] < latest or (of_right and joint[1] == latest)):
                return False
            halves, other = self._last_merge(left), self._last_merge(right)
            if halves is None and other is None:
                return True
            if other is None or (halves and self.arcs[left][1] > self.arcs[right][1]):
                latest, of_right, left = self.arcs[left][1], False, halves[1]
            else:
                latest, of_right, right = self.arcs[right][1], True, other[0]

    def _follows(self, left: str, right: str) -> bool:
        """Whether the state that ``left`` leads to ("": the start) has an arc for ``right``."""
        return not self.bigram or (self._last_merge(right) != ("", "") and (not left or self._may_follow(left, right)))

    def _shortest_path(self, text: str) -> tuple[int, ...]:
        """Ids along the cheapest path that reads ``text``: costs add up along a path, the least one wins."""
        arcs, begun, size = self.arcs, self.begun, len(text)
        best: list[tuple[float, int, str] | None] = [(0.0, -1, ""), *[None] * size]
        for start in range(size):
            if (state := best[start]) is None:
                continue
            cost, _, last = state
            if (follows := self.follows.get(last)) is None:
                follows = self.follows[last] = {}
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                if (arc := begun.get(piece)) is None:
                    break
                if not arc or ((known := best[end]) and known[0] <= cost + arc[1]):
                    continue
                if (allowed := follows.get(piece)) is None:
                    allowed = follows[piece] = self._follows(last, piece)
                if allowed:
                    best[end] = (cost + arc[1], start, piece)
            if text[start] not in arcs and (best[start + 1] is None or cost + FALLBACK_COST < best[start + 1][0]):
                best[start + 1] = (cost + FALLBACK_COST, start, text[start])
        ids, at = [], len(text)
        while at > 0:
            _, start, piece = best[at]
            if piece in arcs:
                ids.append(arcs[piece][0])
            else:
                ids += [self.bytes[b] for b in reversed(piece.encode())] if self.bytes else [self.unknown]
            at = start
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        """Piece ids of a whole text; spans between spaces are looked up when seen before."""
        cache, ids = self.cache, []
        for span in self.spans.findall(self.normalise(text)):
            found = cache.get(span)
            if found is None:
                found = self.older.get(span) or self._shortest_path(span)
                if len(span) < 64:
                    if len(cache) >= CACHE_ENTRIES:  # forget only spans not seen since the last time
                        self.older, self.cache = cache, {}
                        self.follows.clear()
                        cache = self.cache
                    cache[span] = found
            ids += found
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ids stand for."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_compiled: dict[int, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept with its caches between a worker's tasks."""
    if hash(model) not in _compiled:
        _compiled.clear()
        _compiled[hash(model)] = PieceTransducer(model)
    return _compiled[hash(model)]


def _encoder(model: bytes) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, lossless = [], []
                for value in part.column(1):
                    text = value.as_py() or ""
                    ids.append(np.array(transducer.encode(text), np.int32))
                    lossless.append(transducer.decode(ids[-1].tolist()) == text)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column(0), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(lossless)],
                                      names=["doc_id", "piece_ids", "n_pieces", "lossless"])
    return encode


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every whole text.

    ``model`` is the content of a SentencePiece model file; it travels with the tasks, so
    executors need no copy of the file.  Returns one row per row of ``docs`` (doc_id, text):
    doc_id, piece_ids, n_pieces and lossless (decoding the ids gives the text back; a text
    that itself holds the sign for an escaped space is not).  Null and empty texts have no
    ids.  Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _encoder(model), "doc_id bigint, piece_ids array<int>, n_pieces bigint, lossless boolean")

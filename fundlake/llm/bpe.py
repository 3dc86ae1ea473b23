"""BPE encoding and decoding; a segment tree over the ranks of neighbouring pairs picks each merge."""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE_WORDS = 200_000  # words of each of two generations
SIGNS = b".,!?*#$%&;:"
CACHED_LENGTH = 64  # longer words are merged each time, so what is kept is bounded in bytes too
SHORT = 64  # symbols of a word that is merged together with others
DOCS_AT_ONCE = 512
WORDS_AT_ONCE = 4096  # new words that are split and merged together
PLACE = (1 << 32) - 1  # the part of a leaf that tells the place of its pair
UNSUPPORTED = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
# Byte-level vocabularies spell a byte as its Latin-1 character if that one prints, else as the next free one from 256.
_UNPRINTED = [*range(33), *range(127, 161), 173]
SPELLED_BYTES = {**{chr(b): b for b in range(256) if b not in _UNPRINTED}, **{chr(256 + i): b for i, b in enumerate(_UNPRINTED)}}


class PairMerger:
    """Merges neighbouring symbols, always the leftmost pair of lowest rank, until no pair has a rank.

    The leaves of a segment tree hold the rank and place of each neighbouring pair, inner
    nodes the least of their two children.  The root is the next merge, and a merge changes
    three leaves, so a word of n symbols takes n log n steps whatever its length.
    """

    def __init__(self, pairs: Sequence[tuple[int, int, int]]) -> None:
        """``pairs``: (left, right, merged symbol) in order of rank."""
        self.ranks = {left << 32 | right: rank << 32 for rank, (left, right, _) in reversed([*enumerate(pairs)])}
        self.merged = [merged for *_, merged in pairs]
        self.none = len(pairs) << 32  # stands for a pair that can't merge
        self.keys = np.array(sorted(self.ranks), np.int64)
        self.key_ranks = np.array([self.ranks[key] for key in self.keys.tolist()], np.int64)
        self.merged_array = np.array(self.merged, np.int64)

    def merge_all(self, words: list[list[int]]) -> list[list[int]]:
        """What each word's symbols merge to.  Short words of like size share arrays of trees, one row a word."""
        merged, alike = [*words], defaultdict(list)
        for i, word in enumerate(words):
            if len(word) > SHORT:
                merged[i] = self.merge(word)
            elif len(word) > 1:
                alike[(len(word) - 1).bit_length()].append(i)
        for depth, members in alike.items():
            symbols = self._merge_rows([words[i] for i in members], 1 << depth)
            left = symbols >= 0
            flat, ends = symbols[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
            for i, start, end in zip(members, [0, *ends], ends, strict=False):
                merged[i] = flat[start:end]
        return merged

    def _leaves(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Leaves of pairs; the symbol -1 stands for none and merges with nothing."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.key_ranks[found] | places, self.none)

    def _merge_rows(self, words: list[list[int]], leaves: int) -> np.ndarray:
        """Merge every row at once: each pass takes the root of each tree that still has a merge."""
        sizes, places = np.array([len(word) for word in words]), np.arange(leaves + 1)
        symbols = np.full((len(words), leaves + 1), -1)
        symbols[places < sizes[:, None]] = [symbol for word in words for symbol in word]
        tree = np.full((len(words), 2 * leaves), self.none)
        tree[:, leaves:] = self._leaves(symbols[:, :-1], symbols[:, 1:], places[:-1])
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        after, before = np.tile(np.minimum(places + 1, leaves), (len(words), 1)), np.tile(places - 1, (len(words), 1))
        rows = np.arange(len(words))
        while len(rows := rows[tree[rows, 1] < self.none]):
            best = tree[rows, 1]
            at = best & PLACE
            gone, left = after[rows, at], before[rows, at]
            right = after[rows, gone]
            new = self.merged_array[best >> 32]
            symbols[rows, at], symbols[rows, gone] = new, -1
            after[rows, at], before[rows, right] = right, at
            tree[rows, leaves + gone] = self.none
            tree[rows, leaves + at] = self._leaves(new, symbols[rows, right], at)
            first = left < 0
            left = np.where(first, gone, left)
            tree[rows, leaves + left] = np.where(first, self.none, self._leaves(symbols[rows, left], new, left))
            for node in (gone, at, left):
                node = leaves + node >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node >>= 1
        return symbols

    def merge(self, symbols: list[int]) -> list[int]:
        """What one word's symbols merge to, however long it is."""
        ranks, none, size = self.ranks, self.none, len(symbols)
        pairs = [ranks.get(left << 32 | right, none) for left, right in zip(symbols, symbols[1:], strict=False)]
        if size < 2 or min(pairs) == none:
            return symbols
        leaves = 1 << (size - 1).bit_length()
        level = [rank + at for at, rank in enumerate(pairs)] + [none + size] * (leaves - size + 1)
        tree = level
        while len(level) > 1:
            level = [*map(min, level[::2], level[1::2])]
            tree = level + tree
        tree.insert(0, none)
        after, before = [*range(1, size), 0], [*range(-1, size - 1)]
        while (best := tree[1]) < none:
            at = best & PLACE
            gone, left = after[at], before[at]
            right = after[at] = after[gone]
            symbols[at], symbols[gone] = merged, _ = self.merged[best >> 32], -1
            tree[node := leaves + gone] = none
            while (node := node >> 1) and tree[node] != (least := min(tree[2 * node], tree[2 * node + 1])):
                tree[node] = least
            if right:
                before[right] = at
            tree[node := leaves + at] = ranks.get(merged << 32 | symbols[right], none) + at if right else none
            while (node := node >> 1) and tree[node] != (least := min(tree[2 * node], tree[2 * node + 1])):
                tree[node] = least
            if left >= 0:
                tree[node := leaves + left] = ranks.get(symbols[left] << 32 | merged, none) + left
                while (node := node >> 1) and tree[node] != (least := min(tree[2 * node], tree[2 * node + 1])):
                    tree[node] = least
        return [symbol for symbol in symbols if symbol >= 0]


def _read_config(tokenizer: str) -> dict:
    """The content of a tokenizers JSON file; raises ValueError for other kinds than plain BPE."""
    config = json.loads(tokenizer)
    model, added, decoder = config["model"], config["added_tokens"], config.get("decoder")
    if model["type"] != "BPE" or any(model.get(name) for name in UNSUPPORTED):
        raise ValueError("only BPE models without dropout, unknown token, prefix or byte fallback are supported")
    if any(token[name] for token in added for name in ("normalized", "single_word", "lstrip", "rstrip")):
        raise ValueError("only added tokens that are matched as they stand are supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("only byte-level decoders, or none, are supported")
    return config


class BpeModel(dict):
    """A BPE tokenizer of the tokenizers library, with the ids (32-bit, as bytes) of words seen lately.

    The library's own normaliser and splitter prepare a text.  Where they drop white space and
    never look across it, each word between white space is prepared and merged once and then
    looked up; otherwise whole texts are prepared, and their parts are looked up.
    """

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer`` is the content of a tokenizers JSON file; raises ValueError for other kinds than plain BPE."""
        super().__init__()
        self.older: dict = {}
        config, library = _read_config(tokenizer), Tokenizer.from_str(tokenizer)
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        model = config["model"]
        vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.vocabulary = vocabulary
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merger = PairMerger([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.parted = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.by_word = self._parts("a b\n'\t.") == ["a", "b", "'", "."] and not any(re.search(r"\s", t) for t in self.added)
        # Whether the case of letters does not matter, letters stay together and signs stand apart from them.
        self.plain = self.by_word and self._parts(f"{ascii_uppercase},.1{SIGNS.decode()}") == [
            ascii_lowercase, ",.", "1", SIGNS.decode()]

    def _parts(self, text: str) -> list[str]:
        """The parts of a text without added tokens that merge each for itself."""
        text = self.normalise(text)
        return [part for part, _ in self.split(text)] if text else []

    def _letters(self, part: str) -> list[int]:
        symbols = [*map(self.vocabulary.get, part[:-1]), self.vocabulary.get(part[-1] + self.suffix)]
        return [symbol for symbol in symbols if symbol is not None] if None in symbols else symbols

    def _split_added(self, text: str) -> list[str | int]:
        """The parts of a text, and the ids of the added tokens between them."""
        parts, start = [], 0
        for token in self.parted.finditer(text):
            parts += [*self._parts(text[start:token.start()]), self.added[token[0]]]
            start = token.end()
        return parts + self._parts(text[start:])

    def _split_words(self, words: list[str]) -> list[list[str | int]]:
        """What :meth:`_split_added` gives for each word; words without white space or added tokens are split together."""
        alone = {i for i, word in enumerate(words) if len(word.split()) != 1 or self.parted.search(word)}
        together = [i for i in range(len(words)) if i not in alone]
        text = self.normalise(" ".join([words[i] for i in together])) if together else ""
        ends = np.cumsum([len(word) + 1 for word in text.split(" ")]).tolist()
        if len(ends) != len(together):
            return [self._split_added(word) for word in words]
        split: list[list[str | int]] = [self._split_added(word) if i in alone else [] for i, word in enumerate(words)]
        at = 0
        for part, (start, _) in self.split(text):
            while start >= ends[at]:
                at += 1
            split[together[at]].append(part)
        return split

    def _learn(self, units: set) -> None:
        """Note the ids of words or parts that are not at hand: known from before, put together or merged anew."""
        self.update((unit, self.older[unit]) for unit in units & self.older.keys())
        units = units - self.older.keys()
        closed = {unit: core for unit in units if (core := self._core(unit)) is not None}
        if closed:
            self._learn({part for unit, core in closed.items() for part in (core, unit[len(core):])} - self.keys())
            self.update((unit, self[core] + self[unit[len(core):]]) for unit, core in closed.items())
        whole, mixed = [], []
        for unit in units - closed.keys() - self.keys():
            (whole if not self.by_word or (self.plain and unit.isalpha() and unit.islower()) else mixed).append(unit)
        for at in range(0, len(whole), WORDS_AT_ONCE):
            some = whole[at:at + WORDS_AT_ONCE]
            self.update(zip(some, self._merge([unit.decode() for unit in some] if self.by_word else some), strict=True))
        for at in range(0, len(mixed), WORDS_AT_ONCE):
            some = mixed[at:at + WORDS_AT_ONCE]
            split = self._split_words([unit.decode() for unit in some])
            parts = [*{part for own in split for part in own if isinstance(part, str)}]
            ids = dict(zip(parts, self._merge(parts), strict=True)) | {i: _packed([i]) for i in self.added.values()}
            self.update((unit, b"".join([ids[part] for part in own])) for unit, own in zip(some, split, strict=True))

    def _merge(self, parts: list[str]) -> list[bytes]:
        return [*map(_packed, self.merger.merge_all([*map(self._letters, parts)]))]

    def _core(self, unit: bytes | str) -> bytes | None:
        """A word without the signs at its end, if they never merge with what comes before."""
        if not self.by_word or not self.plain or unit[-1] not in SIGNS or len(unit) > CACHED_LENGTH:
            return None
        core = unit.rstrip(SIGNS)
        return core if core[-1:].isalnum() else None

    def _lowered(self, text: str) -> bytes:
        """A text in lower case if its words are looked up so."""
        raw = text.encode()
        small = raw.lower() if self.plain else raw
        return raw if any(token.encode() in small for token in self.added) else small

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each as 32-bit integers in a row."""
        if self.by_word:
            lowered = pa.array([*map(self._lowered, texts)], pa.large_binary()).view(pa.large_string())
            words = pc.ascii_split_whitespace(lowered)
            ends, words = words.offsets.to_numpy(), words.flatten().dictionary_encode()
            units, places = words.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist(), words.indices
        else:
            split = [self._split_added(text) for text in texts]
            ends, numbers = np.cumsum([0, *map(len, split)]), {}
            places = pa.array([numbers.setdefault(unit, len(numbers)) for own in split for unit in own], pa.int32())
            units = [*numbers]
        known = {b"": b""} | {unit: _packed([unit]) for unit in units if isinstance(unit, int)}
        missing = set(units) - known.keys() - self.keys()
        self._learn(missing)
        ids = pa.array([known[unit] if unit in known else self[unit] for unit in units], pa.large_binary()).take(places)
        starts = np.frombuffer(ids.buffers()[1], np.int64)[ends].tolist() if len(ids) else [0] * len(ends)
        content = memoryview(ids.buffers()[2] or b"")
        for unit in missing:
            if len(unit) > CACHED_LENGTH:
                del self[unit]
        if len(self) > CACHE_WORDS:  # forget only what was not seen since the last time
            self.older = dict(self)
            self.clear()
        return [content[start:end].tobytes() for start, end in zip(starts, starts[1:], strict=False)]


class BpeSpelling:
    """What the ids of a BPE tokenizer stand for, added tokens included."""

    def __init__(self, tokenizer: str) -> None:
        """``tokenizer`` is the content of a tokenizers JSON file, of the kinds that :class:`BpeModel` takes."""
        config = _read_config(tokenizer)
        tokens = config["model"]["vocab"] | {token["content"]: token["id"] for token in config["added_tokens"]}
        written = [b""] * (1 + max(tokens.values()))
        for token, number in tokens.items():
            spelled = config.get("decoder") and all(letter in SPELLED_BYTES for letter in token)
            written[number] = bytes(map(SPELLED_BYTES.__getitem__, token)) if spelled else token.encode()
        self.written = pa.array(written, pa.large_binary())
        self.between = b"" if config.get("decoder") else b" "

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; without a decoder, the tokens parted by spaces."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), self.written.take(ids.flatten()))
        texts = pc.binary_join(tokens, pa.scalar(self.between, pa.large_binary()))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids can part the bytes of a letter
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


_models: dict[tuple[type, int], BpeModel | BpeSpelling] = {}


def _model(kind: type, tokenizer: str) -> BpeModel | BpeSpelling:
    """The compiled model, kept with its words between a worker's tasks."""
    key = kind, hash(tokenizer)
    if key not in _models:
        for old in [old for old in _models if old[0] is kind]:
            del _models[old]
        _models[key] = kind(tokenizer)
    return _models[key]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, DOCS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, DOCS_AT_ONCE))


def _encoder(tokenizer: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(BpeModel, tokenizer)
        for part in _slices(batches):
            ids = model.encode([text.as_py() or "" for text in part.column(1)])
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.record_batch([part.column(0), lists, pa.array(np.diff(ends).astype(np.int64))],
                                  names=["doc_id", "token_ids", "n_tokens"])
    return encode


def _decoder(tokenizer: str) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = _model(BpeSpelling, tokenizer)
        for part in _slices(batches):
            yield pa.record_batch([*part.columns, spelling.decode(part.column(1))], names=["doc_id", "token_ids", "n_tokens", "decoded"])
    return decode


def encode_bpe(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, without special tokens around them.

    ``tokenizer`` is the content of a tokenizers JSON file; it travels with the tasks, so
    executors need no copy of the file.  Returns one row per row of ``docs`` (doc_id, text):
    doc_id, token_ids and n_tokens.  Null and empty texts have no ids; repeated rows are
    encoded each; an empty table gives an empty result.  Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _encoder(tokenizer), "doc_id bigint, token_ids array<int>, n_tokens bigint")


def decode_bpe(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of :func:`encode_bpe` with ``decoded``, the text that their ids stand for; no ids give an empty text."""
    return encoded.select("doc_id", "token_ids", "n_tokens").mapInArrow(
        _decoder(tokenizer), "doc_id bigint, token_ids array<int>, n_tokens bigint, decoded string")

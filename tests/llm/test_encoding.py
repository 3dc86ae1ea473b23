"""BPE against the tokenizers library."""

from __future__ import annotations

from array import array
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlake.llm import bpe

PARTS = ["a", "E", "th", "ing", " ", "  ", "\n", "é", "É", "1", "..", "漢", "😀", "\t", "=", "<|endoftext|>", "<|ENDOFTEXT|>",
         "'s", "It'LL", " ", "\x1c", "ǅ", "İ", "Σ", "́", "\x00"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_match_the_library(docs, corpus, no_docs, tokenizer_file, name):
    tokenizer = tokenizer_file(name).decode()
    library = Tokenizer.from_str(tokenizer)
    rows = bpe.decode_bpe(bpe.encode_bpe(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        want = library.encode(dict(corpus)[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (want, len(want))
        assert row.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.decode_bpe(bpe.encode_bpe(no_docs, tokenizer), tokenizer).count() == 0
    assert bpe.encode_bpe(docs.where("text IS NULL").withColumn("doc_id", F.lit(None)), tokenizer).first().token_ids == []
    random, model = Random(4), bpe.BpeModel(tokenizer)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 25))) for _ in range(3000)]
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert array("i", ids).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_words_merge_like_short_ones(tokenizer_file):
    """Rows of trees and one large tree give the same merges."""
    model, random = bpe.BpeModel(tokenizer_file("word_bpe_49k.json").decode()), Random(2)
    words = [model._letters("".join(random.choices("aeinorst", k=random.randint(1, 64)))) for _ in range(500)]
    assert model.merger.merge_all(words) == [model.merger.merge([*word]) for word in words]
    text = "".join(random.choices("aeinorst", k=200_000))
    assert len(model.encode([text])[0]) > 4 * 50_000


def test_a_decoder_joins_whole_batches_without_a_call_per_text(tokenizer_file):
    """Letters whose bytes are parted, missing lists and slices decode like single texts."""
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_str(tokenizer_file(name).decode())
        ids = [library.encode(text, add_special_tokens=False).ids for text in ("one two", "", "漢 é 😀", "It's 12!")]
        lists = pa.array([[1], *ids, None, ids[2][:1]], pa.list_(pa.int32())).slice(1)
        want = [library.decode(own, skip_special_tokens=False) for own in [*ids, [], ids[2][:1]]]
        assert bpe.BpeSpelling(tokenizer_file(name).decode()).decode(lists).to_pylist() == want


def test_words_split_together_give_the_parts_of_each(tokenizer_file):
    """Made-up words, some with white space or added tokens inside, which are split alone."""
    model, random = bpe.BpeModel(tokenizer_file("word_bpe_49k.json").decode()), Random(3)
    words = ["".join(random.choices(PARTS, k=random.randint(1, 6))).strip() or "x" for _ in range(2000)]
    assert model._split_words(words) == [model._split_added(word) for word in words]
    assert model._split_words(["a\x1cb"]) == [model._split_added("a\x1cb")]


def test_words_are_forgotten_in_two_generations(tokenizer_file, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_WORDS", 50)
    model = bpe.BpeModel(tokenizer_file("word_bpe_49k.json").decode())
    texts = [" ".join(f"w{i % 70}x{j}" for j in range(5)) for i in range(300)]
    whole = bpe.BpeModel(tokenizer_file("word_bpe_49k.json").decode()).encode(texts)
    assert [model.encode([text])[0] for text in texts] == whole
    assert len(model) + len(model.older) <= 2 * 50 + 10


def test_other_kinds_of_tokenizers_are_refused(tokenizer_file):
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    with pytest.raises(ValueError, match="only BPE"):
        bpe.BpeModel(tokenizer.replace('"dropout":null', '"dropout":0.1').replace('"dropout": null', '"dropout": 0.1'))

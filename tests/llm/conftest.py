"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import os
from random import Random

import pytest

SCHEMA = "doc_id bigint, text string, digest string, component_id int"


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Invented texts: copies, near copies, shared passages, null, empty, blank, one very long."""
    random = Random(5)
    words = ["".join(random.choices("aeinorstlu", k=random.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(random.choices(words, k=random.choice((1, 2, 12, 13, 14, 60, 300)))) for _ in range(60)]
    passage = " ".join(random.choices(words, k=30))
    texts += [texts[5]] * 4 + [texts[6] + " Extra, end.", texts[6]]
    texts += [f"{texts[i]}\n{passage}\t {texts[i + 1]}" for i in range(8)]
    texts += [None, "", "", " \n ", "na " * 500, " ".join(random.choices(words, k=30_000)), "Ünï ćødé 漢字 <|endoftext|> it's 42!"]
    return list(enumerate(texts, start=3))


@pytest.fixture
def docs(spark, corpus):
    """The corpus with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 0) for i, text in corpus], SCHEMA).repartition(5)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")

    def content(name: str) -> bytes:
        with open(os.path.join(folder, name), "rb") as file:
            return file.read()
    return content

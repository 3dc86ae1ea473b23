"""The corpus pipeline on a small made-up corpus, stage by stage."""

from __future__ import annotations

from random import Random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tokenizer_file, tmp_path):
    """The insult is an invented word; copies and near copies are planted among random texts."""
    tokenizer_file("piece_bpe_32k.model")
    random = Random(12)
    words = ["".join(random.choices("aeinorstlu", k=random.randint(2, 8))) for _ in range(2000)]
    texts = [" ".join(random.choices(words, k=300)) for _ in range(300)]
    toxic = [" ".join([*random.choices(words, k=20), *["glorpish"] * 3]) for _ in range(100)]
    near = [f"{text} end" for text in texts[:20]]
    rows = [(i, text, "en", f"src{i % 3}") for i, text in enumerate([*texts, *toxic, *texts[:30], *near])]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(300 <= i < 400)) for i, *_ in rows], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.table(stage(spark, docs, folder), name)
        left[name] = {row.doc_id: row for row in docs.collect()}
        assert docs.columns == columns or name == "sentencepiece"
    assert left["toxicity"].keys() == {i for i, *_ in rows if not 300 <= i < 400}
    assert left["exact_dedup"].keys() == left["toxicity"].keys() - set(range(30))
    near_left = left["simhash_near_dedup"].keys()
    assert set(range(30, 300)) | set(range(420, 430)) <= near_left < left["exact_dedup"].keys()
    tokens = {i: len(text.split()) for i, text, *_ in rows}
    share = sum(map(tokens.get, left["source_mixing"])) / sum(map(tokens.get, near_left))
    assert left["source_mixing"].keys() < near_left and 0.85 < share < 0.95
    assert left["sentencepiece"].keys() == left["source_mixing"].keys()
    assert all(row.lossless for row in left["sentencepiece"].values())

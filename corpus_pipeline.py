"""Corpus pipeline: from raw documents to the piece ids a language model trains on.

Each stage takes the documents that the stage before it kept, and all but the last return
documents.  ``run`` writes every stage's result to the shared folder, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import exact_dedup, mixing, pieces, queries, simhash, toxicity
from fundlake.llm.common import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir), queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ by at most 3 bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of a mix of 90 % of the tokens, each document at most once."""
    mixed = mixing.mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS, budget_share=0.9, max_epochs=1, seed=7)
    return mixing.keep_mixed(docs, mixed)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document that is left."""
    return pieces.encode_pieces(docs, queries.model_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last stage's rows."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = table(stage(spark, docs, sf_dir), name)
    return docs

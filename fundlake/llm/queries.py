"""Runnable corpus jobs: each takes (spark, folder of <table>.parquet) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    bpe, exact_dedup, filter_audit, lattice, main_text, mixing, passages, pieces, simhash, token_files, toxicity, wordpiece)
from fundlake.session import scratch_dir

TOXIC_FROM = 0.3
HELD_OUT = 2  # remainder of crc32(doc_id) by 4 that no model is fitted on

# The mix: crawled text counts as much as all curated sources together, English half of each.
MIX_WEIGHTS = {("curated",): 1.0, ("crawl",): 1.0, **{(domain, "en"): 3.0 for domain in ("curated", "crawl")}}
CRAWL_SOURCES = ("src0",)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file(name: str) -> bytes:
    """Content of a tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Model fitted on the labelled documents that aren't held out."""
    return toxicity.fit(docs, read(spark, folder, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it was held out from fitting."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_scores(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ by at most 3 bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, radius=3)


def mix_levels() -> dict[str, Column]:
    domain = F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of 80 % of all tokens; small leaves repeat up to 4 times."""
    return mixing.mix(read(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS, budget_share=0.8, max_epochs=4, seed=7)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding."""
    return pieces.encode_pieces(read(spark, folder, "documents"), model_file("piece_bpe_32k.model"))


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token-id files of all documents and read back each document's place and checksum."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), model_file("word_bpe_49k.json").decode(), 1, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece length of every document."""
    return wordpiece.count_tokens(read(spark, folder, "documents"), model_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of 13 words or more of an earlier document."""
    cleaned = passages.remove_repeated_passages(read(spark, folder, "documents"), width=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, and the groups they form."""
    return lattice.near_duplicate_vectors(read(spark, folder, "embeddings"), least=0.9)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """BPE ids of every document and the text they decode to, as digests."""
    tokenizer = model_file("word_bpe_49k.json").decode()
    tokens = bpe.decode_bpe(bpe.encode_bpe(read(spark, folder, "documents"), tokenizer), tokenizer)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A short, B repetitive, C shouting, D holding symbols of code or markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(text), "D": text.rlike("[#$%&*|]")}


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What four quality filters and exact deduplication (E) remove from each source, in every order."""
    text = F.coalesce("text", F.lit(""))
    return filter_audit.audit_filters(
        read(spark, folder, "documents"), quality_filters(text), F.col("source"), read(spark, folder, "labels"),
        repeats="E", digest=F.unhex(F.sha2(text, 256)))

"""The operators of this package applied to a folder of Parquet tables.

Each function takes the session and the folder. ``documents`` holds ``doc_id``,
``text``, ``lang`` and ``source``; ``pages`` holds ``page_id``, ``url`` and ``html``;
``conversations`` holds one row per turn; ``benchmark`` holds the passages that no
training text may contain. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import (
    bpe,
    decontamination,
    language_id,
    license_scan,
    lm_scoring,
    main_text,
    quality_rules,
    similar_sets,
    simhash,
    token_counts,
)
from clickguard.sources.tables import read_table

#: Tokenizer used for encoding and token counts.
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(parts: int) -> Column:
    """True for the documents set aside for testing: one part in ``parts``, chosen by id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and base score of every document, learned from six documents in seven."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = lm_scoring.train_model(docs.where(~held_out(7)))
    scored = lm_scoring.score_texts(docs, model, counts)
    return scored.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, for the token budget of a training mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_path()).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_sets.join_similar(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    found = simhash.join_near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a passage of the benchmark; clean documents have no row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents"), columns=["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where(~held_out(4)))
    found = language_id.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_path()).drop("text")
    decoded = bpe.decode_ids(encoded, tokenizer_path())
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))

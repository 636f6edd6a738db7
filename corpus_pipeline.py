"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents left by the one before and the folder of
Parquet tables, and returns what it keeps, with the columns of ``documents``; the last
returns token ids. ``run`` writes every stage's result to the shared folder and reads
it again, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.bpe import encode_texts
from clickguard.llm.decontamination import find_leaks
from clickguard.llm.language_id import UNDETERMINED, identify_languages, learn_profiles
from clickguard.llm.quality_rules import apply_quality_rules
from clickguard.llm.queries import held_out, tokenizer_path
from clickguard.llm.shared import written
from clickguard.llm.similar_sets import join_similar
from clickguard.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter; the language identified fills a missing ``lang``.

    Without any labelled document there is no language to identify, and ``lang`` stays as it is.
    """
    profiles = learn_profiles(docs.where(~held_out(4)))
    known = F.col("lang_pred") != UNDETERMINED
    found = identify_languages(docs, profiles).where(known | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(known, F.col("lang_pred")))).select(*docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that near copies link, the one with the smallest id.

    Rows with the same id are one document and stay or go together.
    """
    joined = join_similar(docs.select("doc_id", "text"))
    copies = joined.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with its language and source for mixing."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_path()).drop("text")


STAGES = [
    ("language", with_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

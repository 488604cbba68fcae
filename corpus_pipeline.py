"""Cleans a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, source folder) and returns what it keeps; its
result is stored as Parquet in the cluster's shared folder before the next
stage reads it, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.llm import contamination, languages, mixture, near_duplicates, repeated_passages
from qualimetry.plans.storage import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents in which no language can be told, and enters the language found where ``lang`` is null.

    Languages are learned from the labelled documents. In a corpus without
    labels no language has a name; then every text with a letter stays as it is.
    """
    samples = languages.language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike("\\p{L}"))
    known = languages.identify_languages(docs, samples).where(F.col("lang_pred") != languages.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Leaves one document, that with the smallest id, of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Takes passages out of a text that a document with a smaller id has as well; ``n_chars`` follows the text."""
    return repeated_passages.remove_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return contamination.without_contamination(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the documents that the mix takes, with ``copies``, how often a training run is to read each."""
    mixed = mixture.mix_sources(docs, mixture.rotating_weights(docs), mixture.word_count())
    return mixed.where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", remove_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages in turn over the documents of the source folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        folder = new_run_dir(spark, name)
        stage(spark, docs, source).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

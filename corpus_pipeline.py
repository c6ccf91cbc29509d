"""Prepare a document corpus for training: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import contamination, language, mixing, shards, simhash
from tallyline.llm.queries import SHARDS, SOURCE_WEIGHTS
from tallyline.llm.working import stored


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents that lack one, and drop texts without a letter, which have none.

    Given languages stay as they are.  A corpus without any keeps its documents and their null languages.
    """
    found = language.identify_languages(docs, language.train(docs))
    return found.where(~F.col("lang_pred").eqNullSafe("und")).select(
        *[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else f"row.{c}" for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, distance=4)
    extra = stored(groups.where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source so that the sources reach their weights."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to, all of nearly equal bytes."""
    return shards.shard_documents(docs, SHARDS)


STAGES = [
    ("identify languages", keep_identified),
    ("remove near duplicates", keep_one_of_each_group),
    ("remove benchmark passages", keep_uncontaminated),
    ("mix sources", mix_sources),
    ("assign shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each of them returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

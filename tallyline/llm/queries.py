"""The corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm import (archives, clusters, contamination, embeddings, language, licences, mixing, ngram_lm, quality_rules, search,
                           shards, simhash, tokens)

SHARDS = 40
SOURCE_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    counted = tokens.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes; equal texts lie side by side."""
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", shards.text_size("text").alias("size"), shards.text_checksum("text").alias("text_crc32"))
    placed = shards.shard_rows(rows, ["text_crc32", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mixing.mixed_sizes(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), "longest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document over 4-word shingles, and its group at 4 or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, distance=4)


def _fold(name: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(name).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list the records read back."""
    records = archives.read_archives(archives.write_archives(_table(spark, data_dir, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label, and which one of each group to keep."""
    found = embeddings.similar_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a model learned from six sevenths of them."""
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scored = ngram_lm.score_texts(docs, docs.where("not held_out"))
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents, with the licence family of each."""
    return licences.licence_notices(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every vector, and how tight each cluster is."""
    assigned, centroids = clusters.cluster_vectors(_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, dimensions=64)
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(centroids, "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(inertia, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for every benchmark item."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep by plain rules and by their likeness to documents labelled as good."""
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    judged = quality_rules.judge_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), good)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")

"""Cut a table into contiguous shards of nearly equal bytes.

Rows are put in order by range partitioning.  The bytes of each partition are summed, and the
running total over the partitions gives every row its place in the whole table, so shards can be
cut at equal distances without any task seeing more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.working import stored


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text, none for null, and 16 more for its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def text_checksum(text: str) -> Column:
    """CRC-32 of a text's UTF-8 bytes; 0 for null and empty texts."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def shard_rows(rows: DataFrame, order: list[str], shards: int, size: str = "size") -> DataFrame:
    """Add ``shard`` and ``slot`` to narrow rows: contiguous in ``order``, nearly equal in bytes.

    A row belongs to the shard in which its first byte falls, so no shard is off its share by
    more than one row's size, and with fewer rows than shards some stay empty.  Slots count from
    0 in each shard.  Rows equal in every order column may fall on either side of a cut.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy(*order)
    start = F.col("bytes_before") + F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col(size)
    placed = ranged.join(totals, "part").select(
        *rows.columns, (start.cast("double") * shards / F.col("all_bytes")).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"))
    placed = stored(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(first, "shard").withColumn("slot", F.col("place") - F.col("first_place")).drop("place", "first_place")


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` to whole documents without moving their texts.

    Only ids, checksums and sizes are put in order.  The first key of each shard then tells where
    a document belongs; documents equal in id and text stay in one shard.
    """
    key = F.struct(text_checksum(text).alias("checksum"), F.col(doc_id).alias("doc_id"))
    placed = shard_rows(docs.select(key.alias("key"), text_size(text).alias("size")), ["key"], shards)
    starts = placed.groupBy("shard").agg(F.min("key").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("key", "shard"))).alias("starts"))
    first = starts.first()["starts"]  # one entry a shard
    shard = F.lit(0)
    for at in first[1:]:
        start = F.struct(F.lit(at["key"]["checksum"]).alias("checksum"), F.lit(at["key"]["doc_id"]).alias("doc_id"))
        shard = F.when(key >= start, F.lit(at["shard"])).otherwise(shard)
    return docs.withColumn("shard", shard)

"""Running daily purchase-quality counts, updated as web events stream in.

A streaming aggregation per (event date, transaction id) keeps exact running counts in
Spark's state store (so late rows update their own date), and each micro-batch upserts the
updated groups into a stored table.  The daily figures, surplus duplicate keys included, are
sums over that table.  Upserting a group's running totals is idempotent, so a replayed
micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas
from tallyline.functions import columns as C
from tallyline.functions.params import param_text, with_parsed_params
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.store import TableStore
from tallyline.streaming.common import file_stream

GROUPS = "stream/quality_groups"
TOTALS = ["purchases", "unreadable", "null_keys", "test_purchases", "readable_rows"]
STORED_GROUPS = T.StructType([T.StructField("event_date", T.StringType()), T.StructField("transaction_id", T.StringType()),
                              *[T.StructField(name, T.LongType()) for name in TOTALS]])


def running_groups(events: DataFrame, test_user: str = C.TEST_USER) -> DataFrame:
    """Per (event_date, transaction_id): purchases, unreadable, NULL-key, test and readable rows."""
    purchases = with_parsed_params(events.where(F.col("event_name") == F.lit("purchase")))
    readable = F.col("params").isNotNull()
    rows = purchases.select(
        "event_date",
        param_text(F.col("params"), "transaction_id").alias("transaction_id"),
        readable.alias("readable"),
        (F.col("user_pseudo_id") == F.lit(test_user)).alias("is_test"),
    )
    return rows.groupBy("event_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & F.col("transaction_id").isNull()).alias("null_keys"),
        F.count_if(F.col("readable") & F.col("is_test")).alias("test_purchases"),
        F.count_if(F.col("readable")).alias("readable_rows"),
    )


def daily_from_groups(groups: DataFrame) -> DataFrame:
    """Daily quality counts from per-(date, key) running totals."""
    keyed = F.col("transaction_id").isNotNull() & (F.col("readable_rows") > 0)
    return groups.groupBy("event_date").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("unreadable").cast("long").alias("unreadable"),
        F.sum("null_keys").cast("long").alias("null_keys"),
        F.sum("test_purchases").cast("long").alias("test_purchases"),
        F.coalesce(F.sum(F.when(keyed, F.col("readable_rows") - F.lit(1))), F.lit(0)).cast("long").alias("dupes"),
    ).orderBy("event_date")


class QualityCountStream:
    def __init__(self, spark: SparkSession, store: TableStore, groups: str = GROUPS):
        self.spark = spark
        self.groups = KeyedTable(store, groups, STORED_GROUPS, "transaction_id")
        self.checkpoint = f"{store.root}/{groups}_checkpoint"

    def handle(self, updated: DataFrame, batch_id: int) -> None:
        """Replace the stored totals of the groups this micro-batch updated: totals only grow, so the newest are the greatest."""
        newest = lambda rows: rows.groupBy("event_date", "transaction_id").agg(*[F.max(name).alias(name) for name in TOTALS])
        stored = updated.persist()
        try:
            self.groups.merge(stored, newest)
        finally:
            stored.unpersist()

    def run(self, source_dir: str, files_per_batch: int = 1) -> DataFrame:
        events = file_stream(self.spark, source_dir, schemas.WEB_EVENTS, files_per_batch)
        groups = running_groups(events)
        query = (
            groups.writeStream.queryName("quality_counts")
            .outputMode("update")
            .foreachBatch(self.handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.daily()

    def daily(self) -> DataFrame:
        return daily_from_groups(self.groups.read())

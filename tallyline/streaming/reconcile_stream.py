"""Match the web purchase stream with the CRM stream as both arrive, with a bounded wait.

A web row and a CRM row of the same key pair up when the CRM creation time lies within the wait
bound of the web event instant.  Each side is stored as it arrives, and a join of the two streams adds
the new pairs.  Spark's state store holds what has arrived, so a micro-batch reads only its own
rows.  A partner may come at any time after its row, so rows stay in that state; for large
histories keep it on disk, with ``spark.sql.streaming.stateStore.providerClass`` set to the
RocksDB provider.

The table follows from what is stored: all pairs, and the rows without one whose wait is over.  A partner
that arrives later therefore takes its row out of the unmatched ones.  All three tables are written by
Spark's file sink, which commits every micro-batch once, so restarts neither lose nor double rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import columns as C
from tallyline.operators import staging
from tallyline.operators.reconcile import CRM_COLUMNS, WEB_COLUMNS, reconciliation_columns
from tallyline.sources.store import TableStore
from tallyline.streaming.common import file_stream

DEFAULT_WAIT = dt.timedelta(days=3)


class StreamingReconciliation:
    def __init__(self, spark: SparkSession, store: TableStore, wait: dt.timedelta = DEFAULT_WAIT,
                 prefix: str = "stream/reconciliation"):
        self.spark = spark
        self.wait = F.lit(wait // dt.timedelta(microseconds=1))
        self.root = f"{store.root}/{prefix}"

    def _append(self, rows: DataFrame, name: str) -> None:
        """Add all that is available now to the table ``name``; a restart goes on after the last finished batch."""
        query = rows.writeStream.queryName(f"reconciliation_{name}").format("parquet").option(
            "checkpointLocation", f"{self.root}/_checkpoints/{name}").trigger(availableNow=True).start(f"{self.root}/{name}")
        query.awaitTermination()

    def _arriving(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.readStream.schema(like.schema).parquet(f"{self.root}/{name}")

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(f"{self.root}/{name}")

    def _sides(self, events: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Both sides of the match, CRM rows with their creation instant."""
        crm = staging.conform_opportunities(records)
        return (staging.conform_events(staging.stage_web_purchases(events)),
                crm.withColumn("c_micros", C.epoch_micros_of_utc_wall_time(F.col("c_created"))))

    def run(self, web_dir: str, crm_dir: str, files_per_batch: int = 1) -> DataFrame:
        """Take in everything that has arrived and return the table as it is when both streams have ended."""
        web, crm = self._sides(file_stream(self.spark, web_dir, schemas.WEB_EVENTS, files_per_batch),
                               file_stream(self.spark, crm_dir, schemas.OPPORTUNITIES, files_per_batch))
        self._append(web, "web")
        self._append(crm, "crm")
        in_bound = (F.col("w_key") == F.col("c_key")) & (F.abs(F.col("c_micros") - F.col("w_micros")) <= self.wait)
        self._append(self._arriving("web", web).join(self._arriving("crm", crm), in_bound), "pairs")
        return self.table(ended=True)

    def table(self, ended: bool = False) -> DataFrame:
        """The reconciliation table; unless the streams have ended, rows that may still find a partner in bound are held back."""
        web, crm = self._sides(self.spark.createDataFrame([], schemas.WEB_EVENTS), self.spark.createDataFrame([], schemas.OPPORTUNITIES))
        pairs = self._stored("pairs", web.join(crm))
        web, crm = self._stored("web", web), self._stored("crm", crm)
        web_only = web.join(pairs.select("w_key", "w_micros").distinct(), ["w_key", "w_micros"], "left_anti").withColumn("own", F.col("w_micros"))
        keyed = crm.where(F.col("c_key").isNotNull()).join(pairs.select("c_key", "c_micros").distinct(), ["c_key", "c_micros"], "left_anti")
        crm_only = keyed.unionByName(crm.where(F.col("c_key").isNull())).withColumn("own", F.when(F.col("c_key").isNotNull(), F.col("c_micros")))
        alone = web_only.unionByName(crm_only, allowMissingColumns=True)
        if not ended:
            latest = web.agg(F.max("w_micros").alias("at")).unionByName(crm.agg(F.max("c_micros").alias("at"))).agg(F.max("at")).first()[0]
            alone = alone.where(F.col("own").isNull() | (F.col("own") + self.wait < F.lit(latest)))
        return reconciliation_columns(pairs.select(*WEB_COLUMNS, *CRM_COLUMNS).unionByName(alone.select(*WEB_COLUMNS, *CRM_COLUMNS)))

"""Learn the chance that a web purchase gets a CRM record.

One example per keyed web booking (its first purchase event) that isn't internal test traffic; the
label says whether the CRM export holds a record under exactly that key.  Bookings so recent that
their record may still be on its way have no label: they are scored but not learned from.  Features: traffic source and campaign
(indexed, one-hot), log booking value, hour of the purchase (as a point on a 24-hour circle)
and the property's history: the share of the property's earlier bookings that reached the CRM,
computed on the training period only so held-out rows never inform their own feature.  The
property comes from the ground-truth bookings.

Training uses the earlier part of the date range and scoring the later part, as a model would
be used.  Everything runs as Spark jobs: the joins and aggregations build the examples and
Spark ML fits a logistic regression with distributed L-BFGS.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C
from tallyline.operators.staging import dedup_purchases

UNKNOWN = "(none)"
# Weight, in bookings, of the overall rate when smoothing a property's own rate.
PRIOR_WEIGHT = 20.0
# Days after which a CRM record that hasn't arrived counts as missing.
SETTLING_DAYS = 3


def arrival_examples(staged_web: DataFrame, opportunities: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per keyed web booking of a real customer, with its label and raw features.

    The label is NULL in the last ``SETTLING_DAYS`` days before the newest CRM record.
    """
    first = dedup_purchases(staged_web.where(~C.is_test_user(F.col("user_pseudo_id"))))
    newest = opportunities.agg(F.max("created_date").cast("date")).first()[0]
    date = C.parse_compact_date(F.col("event_date"))
    settled = date <= F.date_sub(F.lit(newest).cast("date"), SETTLING_DAYS)
    crm_keys = (
        opportunities.where(F.col("confirmation_number").isNotNull())
        .select(F.col("confirmation_number").alias("transaction_id"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    hotels = bookings.select("transaction_id", F.col("hotel").alias("property_name"))
    minute = C.minute_index_of_micros(F.col("event_timestamp"))
    hour = F.pmod(C.floor_div(minute, 60), F.lit(24)).cast("double")
    return (
        first.join(crm_keys, "transaction_id", "left")
        .join(hotels, "transaction_id", "left")
        .select(
            "transaction_id",
            date.alias("date"),
            F.coalesce(F.col("utm_source"), F.lit(UNKNOWN)).alias("source"),
            F.coalesce(F.col("utm_campaign"), F.lit(UNKNOWN)).alias("campaign"),
            F.coalesce(F.col("property_name"), F.lit(UNKNOWN)).alias("property_name"),
            F.log1p(F.greatest(F.coalesce(F.col("booking_value"), F.lit(0.0)), F.lit(0.0))).alias("log_value"),
            F.sin(hour * F.lit(2 * math.pi / 24)).alias("hour_sin"),
            F.cos(hour * F.lit(2 * math.pi / 24)).alias("hour_cos"),
            F.when(settled, F.coalesce(F.col("label"), F.lit(0.0))).alias("label"),
        )
    )


def split_by_date(examples: DataFrame, train_share: float = 0.75) -> DataFrame:
    """Mark labelled rows in the earliest ``train_share`` of their date range as training rows (``is_train``).

    Only the first and last date are brought to the driver.
    """
    labelled = F.col("label").isNotNull()
    lo, hi = examples.where(labelled).agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return examples.withColumn("is_train", labelled)
    cutoff = lo + (hi - lo) * train_share
    return examples.withColumn("is_train", labelled & (F.col("date") <= F.lit(cutoff)))


def with_property_history(examples: DataFrame) -> DataFrame:
    """Add ``property_rate``: the smoothed CRM arrival rate of the property over training rows.

    One row per property meets the examples; properties without training rows get the
    overall training rate.
    """
    train = examples.where(F.col("is_train"))
    overall = train.agg(F.avg("label")).first()[0]
    overall = 0.5 if overall is None else float(overall)
    rates = train.groupBy("property_name").agg(
        ((F.sum("label") + F.lit(PRIOR_WEIGHT * overall)) / (F.count(F.lit(1)) + F.lit(PRIOR_WEIGHT))).alias("_rate")
    )
    return examples.join(rates, "property_name", "left").withColumn(
        "property_rate", F.coalesce(F.col("_rate"), F.lit(overall))
    ).drop("_rate")


def arrival_pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ["source", "campaign"]
    ]
    encoder = OneHotEncoder(inputCols=["source_idx", "campaign_idx"], outputCols=["source_vec", "campaign_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["source_vec", "campaign_vec", "log_value", "hour_sin", "hour_cos", "property_rate"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def crm_arrival_model(staged_web: DataFrame, opportunities: DataFrame, bookings: DataFrame) -> DataFrame:
    """Fit on the earlier dates and return every booking with its predicted arrival chance.

    Columns: transaction_id, date, source, campaign, property_name, booking value (log),
    label (1.0 when a CRM record exists, NULL while it may still arrive), is_train, arrival_probability.
    """
    examples = with_property_history(split_by_date(arrival_examples(staged_web, opportunities, bookings)))
    fitted = arrival_pipeline().fit(examples.where(F.col("is_train")))
    scored = fitted.transform(examples)
    return scored.select(
        "transaction_id", "date", "source", "campaign", "property_name", "log_value", "label", "is_train",
        vector_to_array(F.col("probability"))[1].alias("arrival_probability"),
    )


def held_out_quality(scored: DataFrame) -> dict[str, float]:
    """Labelled held-out rows: count, base rate, accuracy at 0.5 and area under the ROC curve."""
    test = scored.where(~F.col("is_train") & F.col("label").isNotNull())
    summary = test.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("label").alias("base_rate"),
        F.avg(((F.col("arrival_probability") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
    ).first().asDict()
    auc = BinaryClassificationEvaluator(rawPredictionCol="arrival_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    return {**summary, "auc": auc}

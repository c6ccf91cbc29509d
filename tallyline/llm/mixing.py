"""Mix sources to target weights by repeating whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.working import stored

#: Hash seeds tried for each source.
DRAWS = 32


def word_count(text: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def cycled_weights(sizes: DataFrame, weights: list[int]) -> DataFrame:
    """Add ``weight``, dealt out in turn over the sources in code-point order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def source_targets(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: how much the mix takes from each source.

    ``weighted`` has one row per source with ``source_size`` and a positive ``weight``.  All
    targets together are ``share`` times all sizes and follow the weights, but none exceeds
    ``most`` times its source's size; what a source can't give goes to the others by weight.
    """
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # If the sources before this one give all they can, each weight of the rest gets this much.
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    rows = weighted.withColumns({"level": level, "turn": F.row_number().over(order)})
    fits = F.when(F.col("level") * F.col("weight") <= full, F.struct("turn", "level"))
    return rows.withColumn("level", F.min(fits).over(everything)["level"]).withColumn(
        "target", F.coalesce(F.least(full, F.col("level") * F.col("weight")), full)).drop("level", "turn")


def copies(rate: Column, seed: Column, *identity: str) -> Column:
    """The whole part of ``rate``, plus one more with a chance of its fraction, drawn from a hash of the row's id."""
    draw = F.pmod(F.xxhash64(seed, *identity), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def with_best_seed(sizes: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Add to each source the seed whose draws bring its mix nearest to the target, of ``DRAWS`` that are tried in one pass.

    A single draw may miss the target of a source in which a few long documents hold most words.
    """
    seeds = range(seed, seed + DRAWS)
    rated = rates.select(F.col("source").alias("of"), "rate", "target")
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.lit(s), "doc_id")).alias(f"taken_{s}") for s in seeds]
    drawn = sizes.join(rated, sizes["source"].eqNullSafe(rated["of"])).groupBy("of", "target").agg(*taken)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed")) for s in seeds]))
    best = drawn.select("of", nearest["seed"].alias("seed"))
    return rates.join(best, rates["source"].eqNullSafe(best["of"])).drop("of")


def mix_plan(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 42,
             doc_id: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and the repetition rate of each source.

    The first table has ``doc_id``, ``source`` and ``size`` in words; the second ``source``,
    ``source_size``, ``target``, ``rate`` and the ``seed`` of its draws.  A source without words has rate 0.
    """
    sizes = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights), share, most)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return sizes, stored(with_best_seed(sizes, stored(targets.withColumn("rate", rate), "rates"), seed), "targets")


def mixed_sizes(docs: DataFrame, weights: list[int], seed: int = 42, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it.

    Null texts have size 0, and null is a source of its own.  The same rows give the same mix on
    every run; rows that repeat an id are taken alike.
    """
    sizes, targets = mix_plan(docs, weights, seed=seed, **options)
    targets = targets.withColumnRenamed("source", "of")
    return sizes.join(targets, sizes["source"].eqNullSafe(targets["of"]), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("rate"), F.col("seed"), "doc_id")).alias("taken"))


def mix_documents(docs: DataFrame, weights: list[int], seed: int = 42, doc_id: str = "doc_id", source: str = "source",
                  **options) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with its own columns."""
    _, targets = mix_plan(docs, weights, seed=seed, doc_id=doc_id, source=source, **options)
    targets = targets.select(F.col("source").alias("of"), "rate", "seed")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(targets, F.col("row").getField(source).eqNullSafe(F.col("of")))
    times = copies(F.col("rate"), F.col("seed"), f"row.{doc_id}")
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")

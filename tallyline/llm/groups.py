"""Split large groups of rows so that any two rows of a group still meet in a bounded task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.working import stored


def meeting_parts(rows: DataFrame, key: list[str], member: str, part_rows: int) -> DataFrame:
    """Add ``block``, ``one`` and ``other``: rows of one key meet wherever (one, other) agree.

    A group of up to ``part_rows`` rows stays whole as part (0, 0).  A larger one is dealt into
    blocks by a hash of ``member``, and each pair of blocks becomes a part of about twice that
    many rows.  Two rows of different blocks meet in one part; two rows of the same block meet
    in all of that block's parts, and are to be compared in the part where one equals other.
    """
    large = stored(rows.groupBy(*key).count().where(F.col("count") > part_rows), "large-groups")
    blocks = F.coalesce(F.ceil(F.col("count") / part_rows), F.lit(1)).cast("int")
    dealt = rows.join(large, key, "left").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    return dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "one": F.least("block", "partner"), "other": F.greatest("block", "partner")}).drop("count", "blocks", "partner")

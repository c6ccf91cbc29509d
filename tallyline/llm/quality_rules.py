"""Keep documents that read like trusted ones, and drop those that plain rules refuse.

A document's pieces (words and runs of punctuation), alone and in pairs, are hashed into a fixed number of
buckets.  How often the trusted documents use a bucket, compared with the whole corpus, gives each
piece a log-likelihood ratio; a document's score is the mean over its pieces.  Everything is counted
and scored by Spark's own functions, one document at a time and without a limit on its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Trusted documents that the ratios are learned from at most, chosen by a hash of their ids; all documents are counted and judged.
TRUSTED_DOCUMENTS = 100_000
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words and runs of punctuation; case stays, since text in capitals is rarely prose.
PIECES = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _characters(text: Column, left_out: str) -> Column:
    return F.char_length(F.translate(text, left_out, "")).cast("long")


def repeated_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more, the first occurrence included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda at: F.xxhash64(
        F.get(words, at - 1), F.get(words, at), F.get(words, at + 1)))

    def covered(ordered: Column) -> Column:
        same = lambda one, other: F.coalesce(one["window"] == other["window"], F.lit(False))
        repeated = F.filter(ordered, lambda window, n: same(window, F.get(ordered, n - 1)) | same(window, F.get(ordered, n + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    def counted(found: Column) -> Column:
        """Only texts that repeat a window need their windows in order."""
        placed = F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_once(F.array_sort(placed), covered))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_once(windows, counted)).cast("long")


def rule_measures(text: Column) -> dict[str, Column]:
    """What the plain rules look at; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    return {
        "n_words": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "word_chars": _characters(text, WHITE_SPACE),
        "n_symbols": F.char_length(text) - _characters(text, SYMBOLS),
        "n_dup_lines": _once(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
        "n_repeat_words": _once(words, repeated_words),
    }


def buckets(text: Column) -> Column:
    """The bucket of every piece of a text and of every pair of neighbouring pieces."""
    bucket = lambda *pieces: F.pmod(F.xxhash64(*pieces), F.lit(BUCKETS)).cast("int")
    return _once(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECES), F.lit(0)), lambda pieces: F.concat(
        F.transform(pieces, lambda piece: bucket(piece)),
        F.transform(pieces, lambda piece, n: bucket(piece, F.get(pieces, n + 1)))))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str, text: str) -> Column:
    """The log-likelihood ratio of every bucket between trusted documents and all documents, as a constant array.

    Only the bounded set of trusted ids is sent to the texts, which therefore stay where they are.  Every document counts.  The fewer trusted documents there are, the nearer the ratios are to 0.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("trusted_id")).where("trusted_id is not null").distinct().orderBy(
        F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left")
    counts = marked.select(F.col("trusted_id").isNotNull().alias("trusted"), F.explode(buckets(F.col("text"))).alias("bucket")).groupBy(
        "bucket").agg(F.count("*").alias("everywhere"), F.count_if("trusted").alias("in_trusted"))
    all_buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    rows = all_buckets.agg(F.array_sort(F.collect_list(F.struct("bucket", "everywhere", "in_trusted"))).alias("rows"),
                           F.sum("everywhere").alias("all_pieces"), F.sum("in_trusted").alias("trusted_pieces"))
    # Where the trusted pieces are few, the corpus fills in: BUCKETS more pieces are dealt out as the corpus deals its own.
    expected = lambda row: row["in_trusted"] * F.col("all_pieces") / F.greatest(row["everywhere"], F.lit(1))
    ratios = rows.select(F.transform("rows", lambda row: F.log(
        (expected(row) + BUCKETS) / (F.col("trusted_pieces") + BUCKETS)))).first()[0]
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")  # BUCKETS numbers, folded when planned


def judge_documents(docs: DataFrame, trusted: DataFrame, least: float = -0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure and score every document, and say which to keep.

    ``trusted`` holds ids of documents to keep in its first column.  Returns a struct ``row`` with
    the document's own columns, the ``rule_measures``, ``score``, ``base_failed`` (fewer than 50 words,
    or more than half of them in repeated windows) and ``kept``: no rule failed and the score is at
    least ``least``.  Null and empty texts have no words and are not kept; repeated rows are judged alike.
    """
    ratios = bucket_ratios(docs, trusted, doc_id, text)
    own = F.col(f"row.{text}")
    mean = _once(buckets(own), lambda found: F.aggregate(
        found, F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket)) / F.greatest(F.size(found), F.lit(1)))
    measured = docs.select(F.struct("*").alias("row")).select("row", *[column.alias(name) for name, column in rule_measures(own).items()],
                                                             mean.alias("score"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))

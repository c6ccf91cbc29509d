"""Rank documents for queries by how often they use the queries' rarer terms.

Every document has a sketch: its terms are hashed to places, and each place keeps the greatest
number of occurrences among its terms.  What a term adds to a score grows with its occurrences, so
a query's terms looked up in the sketch give an upper bound of the document's score.  Documents are
then scored exactly from the highest bound downward, until no bound left reaches the scores found.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.working import annotate_texts, stored, text_parts

#: A sketch stores only places that are taken, so there can be many, and two terms seldom share one.
PLACES = 1 << 26
#: Queries are searched in blocks of so many terms, or of one query that has more.
BLOCK_TERMS = 200_000

# Letters and digits are terms, as is every character outside ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return text.translate(_TERM_BYTES).split()


def place(term: bytes) -> int:
    return zlib.crc32(term) % PLACES


def sketch_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of terms, the places they hash to, and the most occurrences at each."""
    def prepare():
        def sketches(texts: list[bytes]) -> list[pa.Array]:
            numbers, places, most = [], [], []
            for value in texts:
                counts, sketch = Counter(terms(value)), {}
                for term, count in counts.items():
                    at = place(term)
                    sketch[at] = max(count, sketch.get(at, 0))
                numbers.append(counts.total())
                places.append(list(sketch))
                most.append(list(sketch.values()))
            ints = pa.list_(pa.int32())
            return [pa.array(numbers, pa.int64()), pa.array(places, ints), pa.array(most, ints)]
        return sketches

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = annotate_texts(rows, "text", "n_terms long, places array<int>, most array<int>", prepare)
    return stored(found.select("row.doc_id", "n_terms", "places", "most"), "sketches")


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and all terms with repeats."""

    documents: int
    terms: int

    def length_part(self, n_terms):
        """How much a document's length lowers the effect of its terms; also for arrays of lengths."""
        return 50 + 50 * n_terms * self.documents // self.terms

    def weight(self, holders: int) -> int:
        """The weight of a term that ``holders`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def impact(count, length_part):
    """What ``count`` occurrences of a term add to a score, for each unit of its weight; also for arrays."""
    return 1_000_000_000 * count // (1000 * count + 20 * length_part)


def query_blocks(queries: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Queries with their distinct terms, in blocks that fit into memory whatever the number of queries."""
    block, size = [], 0
    for row in queries.select(item_id, text).where(F.col(text).isNotNull()).distinct().toLocalIterator():
        if own := sorted(set(terms(row[1].encode()))):
            if block and size + len(own) > BLOCK_TERMS:
                yield block
                block, size = [], 0
            block.append((row[0], own))
            size += len(own)
    if block:
        yield block


def holders(texts: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of the wanted terms."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for _, values in text_parts(batch, lambda rows: rows.column(0)):
                for value in values:
                    found.update(shared.value.intersection(terms(value)))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], names=["term", "held"])

    counted = texts.select("text").mapInArrow(run, "term binary, held long").groupBy("term").agg(F.sum("held").alias("held"))
    return {bytes(row["term"]): row["held"] for row in counted.collect()}  # at most a block's terms


def _bounds(sketches: DataFrame, block: list[list[tuple[bytes, int]]], corpus: Corpus, least: list[float], top: int | None = None) -> DataFrame:
    """Upper bounds of the scores that reach ``least``; with ``top`` only about so many per query and batch.

    The weights of all queries are arranged by place, so one lookup serves a batch of documents and
    all queries.
    """
    entries = np.array(sorted((place(term), query, weight) for query, own in enumerate(block) for term, weight in own), np.int64)
    shared = sketches.sparkSession.sparkContext.broadcast((entries.T.copy(), np.array(least)))
    matrix_rows, lookup_rows = max(1, 4_000_000 // len(block)), max(1, 4_000_000 // len(entries))

    def bounds(rows: pa.RecordBatch) -> np.ndarray:
        asked_place, query, weight = shared.value[0]
        at, most = (rows.column(name).flatten().to_numpy().astype(np.int64) for name in ("places", "most"))
        owner = np.repeat(np.arange(len(rows)), rows.column("places").value_lengths().to_numpy())
        gain = impact(most, corpus.length_part(rows.column("n_terms").to_numpy())[owner])
        start = np.searchsorted(asked_place, at)
        asked = np.searchsorted(asked_place, at, "right") - start
        # One entry for each place of a document and each query term that hashes there.
        entry = np.repeat(start - np.cumsum(asked) + asked, asked) + np.arange(asked.sum())
        cell = np.repeat(owner, asked) * len(block) + query[entry]
        return np.bincount(cell, np.repeat(gain, asked) * weight[entry], len(rows) * len(block)).reshape(len(rows), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), matrix_rows):
                part = batch.slice(first, matrix_rows)
                found = np.vstack([bounds(part.slice(at, lookup_rows)) for at in range(0, len(part), lookup_rows)])
                reached = shared.value[1]
                if top is not None and len(part) > top:
                    reached = np.maximum(reached, np.partition(found, len(part) - top, axis=0)[len(part) - top])
                row, query = np.nonzero(found >= reached)
                yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), part.column("doc_id").take(pa.array(row)),
                                                  pa.array(found[row, query])], names=["query", "doc_id", "bound"])

    return sketches.mapInArrow(run, f"query int, doc_id {sketches.schema['doc_id'].dataType.simpleString()}, bound double")


def _exact_scores(texts: DataFrame, chosen: DataFrame, block: list[list[tuple[bytes, int]]], corpus: Corpus) -> DataFrame:
    """Scores above 0 of the chosen pairs of ``query`` and ``doc_id``.

    The pairs are stored first, so that Spark knows their size: few are sent to the texts, more are joined with them.
    """
    wanted = stored(chosen.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("query").alias("queries")), "candidates")
    shared = texts.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in text_parts(batch, lambda rows: rows.column(1)):
                found = []
                for row, (value, queries) in enumerate(zip(values, part.column(2).to_pylist())):
                    counts = Counter(terms(value))
                    length_part = corpus.length_part(counts.total())
                    for query in queries:
                        score = sum(weight * impact(counts[term], length_part) for term, weight in shared.value[query] if term in counts)
                        if score > 0:
                            found.append((row, query, score))
                row, query, score = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), part.column(0).take(pa.array(row, pa.int64())),
                                                  pa.array(score, pa.int64())], names=["query", "doc_id", "score"])

    pairs = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["of"])).select("doc_id", "text", "queries")
    return pairs.mapInArrow(run, f"query int, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score long")


def _highest(rows: DataFrame, by: str, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(by), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every query, in whole texts.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by id.  Null and
    empty texts have no terms: such queries have no rows, and such documents are found by none.
    Queries that repeat id and text count once; documents that repeat an id are ranked each.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = sketch_documents(texts)
    corpus = Corpus(*sketches.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first())
    id_type = queries.schema[item_id].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score long")
    for items in query_blocks(queries, item_id, item_text) if corpus.terms else ():
        held = holders(texts, {term for _, own in items for term in own})
        block = [[(term, corpus.weight(held[term])) for term in own if term in held] for _, own in items]
        if any(block):
            names = docs.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], f"query int, item_id {id_type}")
            ranked = ranked.unionByName(_search(texts, sketches, block, corpus, top).join(names, "query").select(ranked.columns))
    return ranked


def _search(texts: DataFrame, sketches: DataFrame, block: list[list[tuple[bytes, int]]], corpus: Corpus, top: int) -> DataFrame:
    """Score the documents of the highest bounds, then all whose bounds reach the scores found."""
    first = _highest(_bounds(sketches, block, corpus, [1.0] * len(block), top), "bound", top)
    scored = _highest(_exact_scores(texts, first, block, corpus), "score", top)
    reached = {row["query"]: float(row["score"]) for row in scored.where(F.col("rank") == top).collect()}  # one row per query
    rest = _bounds(sketches, block, corpus, [reached.get(query, 1.0) for query in range(len(block))])
    return stored(_highest(_exact_scores(texts, rest, block, corpus), "score", top), "ranked")

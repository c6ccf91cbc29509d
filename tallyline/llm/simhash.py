"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint of 64 bits is cut into 32 segments, and the number of set bits in each segment
makes a point with 32 small coordinates.  Each differing bit moves the point by one step, so the
Manhattan distance of two points never exceeds the bit distance of their fingerprints.  Pairs
are therefore looked for among near points, and every pair found is verified on the real bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.graph import components
from tallyline.llm.groups import meeting_parts
from tallyline.llm.working import annotate_texts, stored

LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
#: Groups of up to this many fingerprints are compared together, larger ones on their own.
SMALL_GROUP = 64
#: A group with more fingerprints is dealt over several tasks.
PART_ROWS = 20_000


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 if it has no words.

    A–Z count as a–z.  Words are separated by ASCII white space.  A text with fewer words than a
    shingle is one shingle.  A bit is set if more than half of the XXH64 shingle hashes have it.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, stops)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (its 64 bits as a long) beside ``row`` with the document's own columns."""
    return annotate_texts(docs, text, "fingerprint long", lambda: lambda texts: [
        pa.array([fingerprint(value, shingle_words) for value in texts], pa.int64())])


def _cells(bits: Column, distance: int) -> Column:
    """Grid cells through which any two fingerprints within ``distance`` bits find each other.

    The 32 two-bit counts form two halves of 16.  Of two points at most 4 steps apart, one half
    is at most 2 steps apart, and some cell is then at most one step from both: each point goes
    to its own cell of each half and to every cell one step away.
    """
    if distance > 4:
        raise ValueError("the grid finds fingerprints that differ in at most 4 bits")
    cells = []
    for half in (0, 1):
        part = F.shiftrightunsigned(bits, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        counts = part - F.shiftright(part, 1).bitwiseAND(F.lit(0x55555555))  # of each two bits, in their place
        point = counts + F.lit(half << 32)
        cells.append(point)
        for step in (1 << shift for shift in range(0, 32, 2)):
            cells.append(F.when(point.bitwiseAND(F.lit(2 * step)) == 0, point + F.lit(step)))
            cells.append(F.when(point.bitwiseAND(F.lit(3 * step)) != 0, point - F.lit(step)))
    return F.array_compact(F.array(*cells))


def near_links(bits: np.ndarray, group: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints of a group that chains of near pairs connect.

    Rows of a group are adjacent.  Row i meets row i+1, then i+2 and so on; a near pair counts only
    if its two sides aren't connected yet, so a dense group gives one link a row, not one a pair.
    """
    root, at, links = np.arange(len(bits)), np.arange(len(bits)), []
    single = len(group) > 0 and group[0] == group[-1]
    for ahead in count(1):
        at = at[: np.searchsorted(at, len(bits) - ahead)]
        at = at[group[at] == group[at + ahead]]
        if not len(at) or single and not root.any():
            return links
        new = at[root[at] != root[at + ahead]]
        differing = (bits[new] ^ bits[new + ahead]).view(np.uint64)  # signed numbers are counted without their sign
        new = new[np.bitwise_count(differing) <= distance]
        if len(new):
            links.append((bits[new], bits[new + ahead]))
            for a, b in zip(root[new].tolist(), root[new + ahead].tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (up := root[root]).tobytes() != root.tobytes():
                root = up


def _links_in(keys: np.ndarray, bits: np.ndarray, distance: int) -> pa.RecordBatch:
    group = np.cumsum((keys != np.roll(keys, 1, axis=0)).any(axis=1))
    sizes = np.bincount(group)[group]
    small = (sizes > 1) & (sizes <= SMALL_GROUP)
    links = near_links(bits[small], group[small], distance)
    for g in np.unique(group[sizes > SMALL_GROUP]):
        a, b = np.searchsorted(group, (g, g + 1))
        links += near_links(bits[a:b], group[a:b], distance)
    one, other = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*links) if links else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], names=["one", "other"])


def near_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``distance`` bits.

    ``distinct`` has the column ``fingerprint``.  Every near pair is connected, directly or
    through other near pairs.
    """
    cells = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"), distance)).alias("cell"))
    key = ["cell", "one", "other"]
    parts = meeting_parts(cells, ["cell"], "fingerprint", PART_ROWS).select(*key, "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([column.to_numpy().astype(np.int64) for column in batch.columns])
            rows = np.concatenate([held, rows])
            last = int((rows[:, :3] == rows[-1, :3]).all(axis=1).argmax()) if len(rows) else 0
            rows, held = rows[:last], rows[last:]  # the last group may go on in the next batch
            yield _links_in(rows[:, :3], rows[:, 3].copy(), distance)
        yield _links_in(held[:, :3], held[:, 3].copy(), distance)

    return parts.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "one long, other long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    reachable through fingerprints that differ in at most ``distance`` bits.  Equal fingerprints
    are compared once, however many documents share them.  Texts without words (null and empty
    ones too) share the fingerprint 0.  Rows that repeat an id share a group; a null id keeps its
    row but names no group.
    """
    marked = stored(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words)
                    .select("row.doc_id", "fingerprint"), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    reached = components(near_fingerprints(first, distance)).withColumnRenamed("node", "fingerprint")
    root = first.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = root.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = root.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

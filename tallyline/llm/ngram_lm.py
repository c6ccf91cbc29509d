"""Score texts with a language model whose frequent n-grams' counts live in one Bloom filter.

Counts are kept as their logarithm: an n-gram of quantised count q is entered q times, each time
with another number beside it.  A reader probes 1, 2, 3 … until an entry is missing and so gets
the count back.  The filter has a fixed greatest size, so it can be sent to every worker.  The
n-grams that don't fit are kept in a table with their exact counts, which is joined to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.working import annotate_texts, stored, text_parts

LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
END = xxhash.xxh64_intdigest(b" ")  # no word holds a blank
#: Quantised counts are powers of this base.
BASE = 1.5
#: Bits probed for each entry, and bits of filter for each entry.
PROBES, BITS_PER_ENTRY = 5, 8
#: The filter's greatest size.  Of a corpus that needs more, the rarest n-grams' counts are joined.
FILTER_BYTES = 96 << 20
#: Words with their exact counts that are sent to every worker; other words' counts are joined.
FREQUENT_WORDS = 250_000
#: Counts that a task gathers before it hands them on.
COUNTS_AT_ONCE = 2_000_000
#: How many sightings the one-word estimate is worth beside those of a word pair.
PRIOR = 400.0


def hashed_tokens(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words and its end.  A-Z count as a-z; ASCII white space separates words."""
    digest = xxhash.xxh64_intdigest
    return np.array([*map(digest, text.translate(LOWER).split()), END], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of a common hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def preceding(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; the text's start counts as an end."""
    return np.r_[np.uint64(END), tokens[:-1]]


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One key for each token and the one before it."""
    return _mixed(before * np.uint64(3) + _mixed(tokens))


def quantised(counts: np.ndarray) -> np.ndarray:
    """The greatest q for which BASE ** (q - 1) doesn't exceed the count; 0 for none."""
    return np.where(counts > 0, np.floor(np.log(np.maximum(counts, 1)) / math.log(BASE) + 1e-9) + 1, 0).astype(np.int64)


def _steps(keys: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for the entries (key, number) start, and how far apart they are."""
    start = _mixed(keys + np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64)))
    return start, _mixed(start) | np.uint64(1)


@dataclass(frozen=True)
class CountFilter:
    """Blocks of one Bloom filter over (n-gram, 1 … quantised count)."""

    blocks: np.ndarray  # block, byte
    least: np.ndarray | int = 0  # by block: n-grams of a lower quantised count were left out; 0 if none were

    @staticmethod
    def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
        """The block of each key by its leading bits, so that sorted keys of a block are adjacent."""
        return (keys >> np.uint64(65 - blocks.bit_length())).astype(np.int64)

    @staticmethod
    def least_kept(levels: np.ndarray, size: int) -> int:
        """The lowest quantised count from which all n-grams fit into ``size`` bytes; 0 if every one does."""
        need = np.cumsum(np.bincount(levels)[::-1] * np.arange(levels.max(initial=0), -1, -1))[::-1]
        return int(np.flatnonzero(need * BITS_PER_ENTRY <= size * 8 * 1.1).min(initial=len(need)))

    @staticmethod
    def filled(keys: np.ndarray, counts: np.ndarray, size: int) -> bytes:
        """One block of ``size`` bytes with the n-grams that fit, the most frequent first."""
        levels, bits = quantised(counts), np.zeros(size * 8, np.uint8)
        least = CountFilter.least_kept(levels, size)
        keys, levels = (x[levels >= least] for x in (keys, levels))
        for number in range(1, levels.max(initial=0) + 1):
            start, step = _steps(keys[levels >= number], number)
            for probe in range(PROBES):
                bits[(start + np.uint64(probe) * step) % np.uint64(len(bits))] = 1
        return np.packbits(bits, bitorder="little").tobytes()

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The middle of the whole numbers that each key's count may be; 0 for keys never counted, but for a few errors.

        NaN if the key may be among those left out.
        """
        bits, block = self.blocks.shape[1] * 8, self.block_of(keys, len(self.blocks))
        found, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for number in count(1):
            start, step = _steps(keys[alive], number)
            for probe in range(PROBES):
                at = (start + np.uint64(probe) * step) % np.uint64(bits)
                held = self.blocks[block[alive], at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1
                alive, start, step = alive[held], start[held], step[held]
            if not len(alive):
                middle = np.where(found > 0, (np.ceil(BASE ** (found - 1.0)) + np.ceil(BASE ** found) - 1) / 2, 0.0)
                return np.where(found < np.broadcast_to(self.least, len(self.blocks))[block], np.nan, middle)
            found[alive] = number


@dataclass(frozen=True)
class LanguageModel:
    """What scoring needs on every worker."""

    filter: CountFilter
    frequent: np.ndarray  # hashes of the most frequent words, in order
    frequent_counts: np.ndarray
    tokens: int
    words: int


def _part_counts(docs: DataFrame, text: str, keys: Callable[[np.ndarray], np.ndarray],
                 rows: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Count keys over many texts of a task at once; ``rows`` gets them sorted."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        found, back = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
        return rows(found, np.bincount(back, np.concatenate([part[1] for part in parts])).astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, texts in text_parts(batch, lambda rows: rows.column(0)):
                waiting.append(np.unique(np.concatenate([keys(hashed_tokens(value)) for value in texts]), return_counts=True))
                size += len(waiting[-1][0])
                if size >= COUNTS_AT_ONCE:
                    yield merged(waiting)
                    waiting, size = [], 0
        if waiting:
            yield merged(waiting)

    return docs.select(F.col(text).cast("string")).mapInArrow(run, schema)


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    """Exact count of every word, by its hash."""
    rows = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])
    return _part_counts(docs, text, lambda tokens: tokens, rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _build_filter(docs: DataFrame, text: str, words: DataFrame, tokens: int) -> tuple[CountFilter, DataFrame]:
    """Count all word pairs, and fill the filter with them and the words, each block in its own task.

    Also returns ``key`` and ``n`` of the n-grams that it has no room for.  A block takes the
    n-grams of about a million tokens, so tasks stay small as the corpus grows.
    """
    blocks = 1 << min(20, max(6, math.ceil(math.log2(max(1, tokens) / 2 ** 20))))
    size = max(8, min(FILTER_BYTES, tokens * BITS_PER_ENTRY // 8) // blocks)

    def packed(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """One row per block that has keys, with all of them, which moves and sorts far less than a row per key."""
        held, cuts = np.unique(CountFilter.block_of(keys, blocks), return_index=True)
        columns = [[part.tobytes() for part in np.split(x, cuts[1:])][:len(held)] for x in (keys, n.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), *(pa.array(x, pa.binary()) for x in columns)], names=["block", "keys", "counts"])

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            order = np.argsort(keys)
            yield packed(keys[order], np.minimum(n[order], np.iinfo(np.uint32).max))

    def fill(table: pa.Table) -> pa.Table:
        keys, n = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
                   for name, kind in (("keys", np.uint64), ("counts", np.uint32)))
        keys, back = np.unique(keys, return_inverse=True)
        n = np.bincount(back, n).astype(np.int64)
        levels = quantised(n)
        least = CountFilter.least_kept(levels, size)
        out = levels < least
        columns = {"block": [table["block"][0].as_py()], "least": [least], "bits": [CountFilter.filled(keys, n, size)],
                   "key": keys[out].view(np.int64), "n": n[out]}
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        block, *rest = (pa.array(values, kind) for values, kind in zip(columns.values(), kinds))
        with_nulls = [pa.concat_arrays([x, pa.nulls(out.sum(), x.type)]) for x in (block, *rest[:2])]
        return pa.table([*with_nulls, *(pa.concat_arrays([pa.nulls(1, x.type), x]) for x in rest[2:])], names=[*columns])

    schema = "block long, keys binary, counts binary"
    counted = _part_counts(docs, text, lambda tokens: pair_keys(preceding(tokens), tokens), packed, schema).unionByName(words.mapInArrow(pack_words, schema))
    stored_blocks = stored(counted.groupBy("block").applyInArrow(fill, "block long, least long, bits binary, key long, n long"), "n-grams")
    filled = stored_blocks.where("block is not null").select("block", "least", "bits").toArrow()
    table, least = np.zeros((blocks, size), np.uint8), np.zeros(blocks, np.int64)
    least[filled["block"].to_numpy()] = filled["least"].to_numpy()
    for at, bits in zip(filled["block"].to_pylist(), filled["bits"]):
        table[at] = np.frombuffer(bits.as_buffer(), np.uint8)
    return CountFilter(table, least), stored_blocks.where("key is not null").select("key", "n")


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The words whose count no more than ``most`` words reach, sorted by hash."""
    order = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("reached", F.sum("words").over(order))
    least = reached.where(F.col("reached") <= most).agg(F.min("n")).first()[0]
    table = counts.where(F.col("n") >= (least or 0)).toArrow() if least else None
    if table is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    words = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["n"].to_numpy()[order]


def _looked_up(keys: np.ndarray, counts: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The count of each key, asked for once."""
    distinct, back = np.unique(keys, return_inverse=True)
    return counts(distinct)[back]


def _log_likelihoods(pair: np.ndarray, single: np.ndarray, context: np.ndarray, model: LanguageModel) -> np.ndarray:
    """log10 of each token's probability after the one before it, from the counts of both, the token and the one before.

    The share of the pair among all that followed the word before is smoothed with the token's own
    frequency, so words never seen together, or never seen at all, keep a chance.
    """
    alone = (single + 1) / (model.tokens + model.words + 1)
    return np.log10((np.minimum(pair, context) + PRIOR * alone) / (context + PRIOR))


def _open_scores(texts: DataFrame, model: Broadcast[LanguageModel], left_out: DataFrame) -> DataFrame:
    """Likelihood of the tokens that the filter alone couldn't score: ``at`` and ``more_score``.

    ``texts`` has ``at`` and ``open``, which holds each such token after the one before it.
    """
    def grams(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        before, tokens = np.frombuffer(b"".join(values), np.uint64).reshape(-1, 2).T
        return pair_keys(before, tokens), tokens, before

    def owners(values: list[bytes]) -> np.ndarray:
        return np.repeat(np.arange(len(values)), [len(value) // 16 for value in values])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in text_parts(batch, lambda rows: rows.column(1)):
                keys, owner = np.concatenate(grams(values)), np.tile(owners(values), 3)
                unknown = np.isnan(_looked_up(keys, model.value.filter.counts))
                keys, owner = keys[unknown], owner[unknown]
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                first = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])][:len(keys)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner[first])), pa.array(keys[first].view(np.int64))], names=["at", "key"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in text_parts(batch, lambda rows: rows.column(1)):
                found = part.column(2).flatten()
                known, first = np.unique(pc.struct_field(found, "key").to_numpy().view(np.uint64), return_index=True)
                n = np.r_[pc.struct_field(found, "n").to_numpy()[first], 0]  # the last for keys never counted

                def counts(keys: np.ndarray) -> np.ndarray:
                    at = np.searchsorted(known, keys)
                    joined = n[np.where(np.r_[known, np.uint64(0)][at] == keys, at, len(known))]
                    kept = model.value.filter.counts(keys)
                    return np.where(np.isnan(kept), joined, kept)

                likely = _log_likelihoods(*(_looked_up(keys, counts) for keys in grams(values)), model.value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.bincount(owners(values), likely, len(values)))], names=["at", "more_score"])

    found = texts.mapInArrow(ask, "at long, key long").join(left_out, "key").groupBy("at").agg(F.collect_list(F.struct("key", "n")).alias("found"))
    return texts.join(found, "at", "left").select("at", "open", F.coalesce("found", F.array().cast("array<struct<key:bigint,n:bigint>>"))).mapInArrow(
        score, "at long, more_score double")


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Learn a model from ``training`` and score every document with it.

    Returns ``row`` (the document's other columns), ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 likelihood under exact
    add-one word frequencies) and ``score`` (log10 likelihood under the model).  A null text is
    an empty one and consists of its end.  Rows that repeat are scored alike; without any
    training text all words are equally unknown.
    """
    counts = stored(_word_counts(training, text), "word-counts")
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held, left_out = _build_filter(training, text, counts, tokens)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(held, *_frequent(counts, FREQUENT_WORDS), tokens, words))

    def annotate(texts: list[bytes]) -> list[pa.Array]:
        learned, results = model.value, []
        hashed = [hashed_tokens(value) for value in texts]
        ends = np.cumsum([0, *map(len, hashed)])
        flat = np.concatenate([np.empty(0, np.uint64), *hashed])
        at = np.minimum(np.searchsorted(learned.frequent, flat), max(0, len(learned.frequent) - 1))
        frequent = learned.frequent[at] == flat if len(learned.frequent) else np.zeros(len(flat), bool)
        weight = np.zeros(len(flat))
        weight[frequent] = np.log10(learned.frequent_counts[at[frequent]] + 1)
        before, single = preceding(flat), _looked_up(flat, learned.filter.counts)
        context = np.r_[learned.filter.counts(before[:1]), single[:-1]]
        likely = _log_likelihoods(_looked_up(pair_keys(before, flat), learned.filter.counts), single, context, learned)
        unscored = np.isnan(likely)
        likely[unscored] = 0
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            rare = flat[a:b][~frequent[a:b]].view(np.int64)
            results.append((b - a, int(frequent[a:b].sum()), float(weight[a:b].sum()), float(likely[a:b].sum()), rare,
                            np.stack([before[a:b], flat[a:b]], 1)[unscored[a:b]].tobytes()))
        columns = zip(*results) if results else [()] * 6
        return [pa.array(column, kind) for column, kind in zip(columns, (
            pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.binary()))]

    scored = annotate_texts(docs, text, "n_tokens long, known long, weight double, score double, rare array<long>, open binary", lambda: annotate)
    scored = stored(scored.select(F.col("row").dropFields(text).alias("row") if len(docs.columns) > 1 else "row", *scored.columns[1:],
                                  F.monotonically_increasing_id().alias("at")), "scored")
    others = scored.select("at", F.explode("rare").alias("key")).join(counts, "key").groupBy("at").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_weight"))
    opened = _open_scores(scored.where("length(open) > 0").select("at", "open"), model, left_out)
    zero = F.lit(0)
    return scored.join(others, "at", "left").join(opened, "at", "left").select(
        "row", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("weight") + F.coalesce("more_weight", zero) - F.col("n_tokens") * math.log10(tokens + words + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))

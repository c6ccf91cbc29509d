"""Find passages of benchmark items in training documents with suffix arrays.

Documents are read in shards.  Each shard gets a suffix array: the places where a benchmark
passage could begin, sorted by the words that follow.  Every benchmark suffix is then looked up
by binary search, which gives all the places where it occurs word for word.  Passages that many
items share are looked up once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.working import Annotator, annotate_texts, stored

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x100))
#: Benchmark words that are sent to the workers at once; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000
FOUND = ("n_words long, hit_words array<int>, items array<string>, "
         "longest struct<words:int,item:string,first_word:int>")


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">i4")).view(f"S{4 * rows.shape[1]}").ravel()


def suffix_array(words: np.ndarray, longest: int) -> np.ndarray:
    """All places of ``words`` in the order of the up to ``longest`` words that follow."""
    rank, known = np.unique(words, return_inverse=True)[1], 1
    while known < longest:
        after = np.r_[rank[known:] + 1, np.zeros(min(known, len(rank)), np.int64)]
        rank, known = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1], 2 * known
    return np.argsort(rank, kind="stable")


@dataclass(frozen=True)
class Passages:
    """The distinct windows of a block of items, with the items that each one occurs in."""

    numbers: dict[bytes, int]
    words: np.ndarray  # word numbers of all items, each item followed by a 0
    order: np.ndarray  # suffix array of ``words``
    begins: np.ndarray  # where each item begins in ``words``
    ids: list[str | None]
    rows: np.ndarray  # word numbers, one row per window, 0 after the end of a short item
    lengths: np.ndarray
    listed: np.ndarray  # by window: its place in ``item_lists``
    item_lists: list[list[str]]  # windows that occur in the same items share one list

    @cached_property
    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest sort key of a text that begins with each window."""
        low, short = _sortable(self.rows), np.flatnonzero(self.lengths < self.rows.shape[1])
        high = low.copy() if len(short) else low
        after = np.arange(self.rows.shape[1]) >= self.lengths[short, None]  # beyond a short item any word may follow
        high[short] = _sortable(np.where(after, np.iinfo(np.int32).max, self.rows[short]))
        return low, high

    @cached_property
    def openings(self) -> np.ndarray:
        """What windows begin with: two words as one number, or one word if some item has no more."""
        first = self.rows[:, 0].astype(np.int64)
        return np.unique(first if self.lengths.min() == 1 else first * (len(self.numbers) + 1) + self.rows[:, 1])

    @cached_property
    def text(self) -> bytes:
        return self.words.astype(">i4").tobytes()

    def place_of(self, passage: bytes) -> int | None:
        """Where a passage (word numbers of four bytes each) occurs in the items."""
        words_at = lambda place: self.text[4 * place:4 * place + len(passage)]
        at = bisect_left(self.order, passage, key=words_at)
        return int(self.order[at]) if at < len(self.order) and words_at(self.order[at]) == passage else None


def passages_of(items: list[tuple[str | None, list[bytes]]], window: int) -> Passages:
    """Every distinct window of the items; an item shorter than the window is one window."""
    items = [(key, words) for key, words in items if words]
    numbers: dict[bytes, int] = {}
    words = np.array([number for _, own in items for number in [*(numbers.setdefault(word, len(numbers) + 1) for word in own), 0]], np.int32)
    sizes = np.array([len(own) for _, own in items], np.int64)
    begins, windows = np.cumsum(sizes + 1) - sizes - 1, np.maximum(1, sizes - window + 1)
    item = np.repeat(np.arange(len(items)), windows)
    place = begins[item] + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    rows = np.r_[words, np.zeros(window, np.int32)][place[:, None] + np.arange(window)]
    rows[np.arange(window) >= sizes[item, None]] = 0
    _, first, same = np.unique(_sortable(rows), return_index=True, return_inverse=True)
    # Windows of the same items share one list of ids.  Random numbers add up alike only for equal sets.
    ids = sorted({key for key, _ in items} - {None})
    number = {key: at for at, key in enumerate(ids)}
    owner = np.array([number.get(key, -1) for key, _ in items], np.int64)[item]
    held, owner = np.divmod(np.unique(same[owner >= 0] * (len(ids) + 1) + owner[owner >= 0]), len(ids) + 1)
    sums = np.zeros(len(first), np.uint64)
    np.add.at(sums, held, np.random.default_rng(1).integers(1, 1 << 63, len(ids), np.uint64)[owner])
    _, example, listed = np.unique(sums, return_index=True, return_inverse=True)
    cuts = np.searchsorted(held, [example, example + 1]).T.tolist()
    return Passages(numbers, words, suffix_array(words, int(sizes.max(initial=0))), begins, [key for key, _ in items], rows[first],
                    np.minimum(sizes[item[first]], window), listed, [[ids[i] for i in owner[a:b]] for a, b in cuts])


def occurrences(words: np.ndarray, tests: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``words`` where a window occurs: window indexes and word positions.

    ``words`` must end with one window of zeros.  Only places whose first words begin some window
    are sorted into the suffix array; no window can be found at any other place.  As the windows
    are distinct, a place is found once, and once more for each shorter item that occurs there.
    """
    window, base = tests.rows.shape[1], len(tests.numbers) + 1
    opening = words if tests.lengths.min() == 1 else words[:-1].astype(np.int64) * base + words[1:]
    places = np.flatnonzero(np.isin(opening, tests.openings))
    keys = _sortable(words[places[:, None] + np.arange(window)])
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    low, high = (np.searchsorted(keys, own, side) for own, side in zip(tests.keys, ("left", "right")))
    found = high - low
    within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return np.repeat(np.arange(len(found)), found), places[np.repeat(low, found) + within]


def longest_match(runs: list[np.ndarray], tests: Passages) -> tuple[int, int, int]:
    """The longest part of any run of word numbers that an item holds: its words, its run and its first word there."""
    best = (0, 0, 0)
    for at, run in enumerate(runs):
        text = run.astype(">i4").tobytes()
        if len(run) > best[0] and tests.place_of(text) is not None:
            best = (len(run), at, 0)
        # Every part of a match is a match, so at each end it is enough to try one word more than the best so far.
        for end in range(best[0] + 1, len(run) + 1):
            while end > best[0] and tests.place_of(text[4 * (end - best[0] - 1):4 * end]) is not None:
                best = (best[0] + 1, at, end - best[0] - 1)
    return best


def search_shard(texts: list[list[bytes]], tests: Passages) -> list[tuple | None]:
    """Per text: hit word positions, ids of the items found, and the longest match; None without any."""
    window = tests.rows.shape[1]
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    numbers = np.zeros(starts[-1] + window, np.int32)
    for start, words in zip(starts.tolist(), texts):
        numbers[start:start + len(words)] = np.fromiter(map(tests.numbers.get, words, repeat(0)), np.int32, len(words))
    passage, place = occurrences(numbers, tests)
    results: list[tuple | None] = [None] * len(texts)
    if not len(passage):
        return results
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, place, 1)
    np.add.at(edges, place + tests.lengths[passage], -1)
    hits = np.flatnonzero(np.cumsum(edges))
    # The lists of items that occur in each text, each list once.
    text, listed = np.divmod(np.unique((np.searchsorted(starts, place, "right") - 1) * len(tests.item_lists) + tests.listed[passage]),
                             len(tests.item_lists))
    found: dict[bytes, list[str]] = {}
    for group in np.split(np.arange(len(text)), np.flatnonzero(np.diff(text)) + 1):
        at, lists = int(text[group[0]]), listed[group]
        if lists.tobytes() not in found:
            found[lists.tobytes()] = sorted({key for own in lists for key in tests.item_lists[own]})
        mine = hits[slice(*np.searchsorted(hits, (starts[at], starts[at + 1])))]
        runs = np.split(mine, np.flatnonzero(np.diff(mine) > 1) + 1)
        words, run, first = longest_match([numbers[own] for own in runs], tests)
        begin = runs[run][first]
        item = np.searchsorted(tests.begins, tests.place_of(numbers[begin:begin + words].astype(">i4").tobytes()), "right") - 1
        results[at] = ((mine - starts[at]).tolist(), found[lists.tobytes()],
                       {"words": words, "item": tests.ids[item], "first_word": int(begin - starts[at])})
    return results


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for key, value in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        block.append((key, words_of(bytes(value or b""))))
        size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Look up every benchmark passage of ``window`` words in every document.

    Returns ``row`` (the document's own columns), ``n_words``, ``hit_words`` (positions of words
    inside any passage), ``items`` (ids of the items found) and ``longest`` (the longest run of those
    words that an item holds verbatim: its words, the item and its first word).  An item of fewer words is one passage.  Null and
    empty texts have no words and match nothing; an item without an id marks words but isn't
    listed.  Repeated rows are searched like any other.
    """
    context = docs.sparkSession.sparkContext

    def prepare(tests) -> Callable[[], Annotator]:
        def annotate(texts: list[bytes]) -> list[pa.Array]:
            shard = [words_of(value) for value in texts]
            found = search_shard(shard, tests.value) if len(tests.value.rows) else [None] * len(shard)
            hits, items, longest = zip(*(x or ([], [], None) for x in found)) if found else ((), (), ())
            kind = pa.struct([("words", pa.int32()), ("item", pa.string()), ("first_word", pa.int32())])
            return [pa.array([len(words) for words in shard], pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                    pa.array(items, pa.list_(pa.string())), pa.array(longest, kind)]

        return lambda: annotate

    blocks = _item_blocks(benchmark, item_id, item_text)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        return annotate_texts(docs, text, FOUND, prepare(context.broadcast(passages_of(block, window))))
    # Each further block reads the texts again, but only what it finds is written.
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "documents")
    texts, passes = rows.select("at", F.col("row").getField(text).alias("text")), []
    for block in chain([block, following], blocks):
        tests = context.broadcast(passages_of(block, window))
        found = annotate_texts(texts, "text", FOUND, prepare(tests)).select("row.at", "n_words", "hit_words", "items", "longest")
        passes.append(stored(found.where("size(hit_words) > 0") if passes else found, "passages"))
        tests.unpersist()
    merged = reduce(DataFrame.unionByName, passes).groupBy("at").agg(
        F.max("n_words").alias("n_words"), *(F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in ("hit_words", "items")),
        F.max("longest").alias("longest"))
    return rows.join(merged, "at").drop("at")


def is_contaminated(share: float = 0.05) -> Column:
    """Whether at least ``share`` of a document's words, and at least one, lie in benchmark passages."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits >= F.col("n_words") * F.lit(share).cast("decimal(10,6)"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    return find_passages(docs, benchmark, window, text).where(~is_contaminated()).select("row.*")

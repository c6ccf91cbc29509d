"""Corpus operators against plain versions of themselves, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import (archives, contamination, embeddings, graph, groups, language, licences, mixing, ngram_lm,
                           shards, simhash, tokens)

DOCS = "doc_id long, text string, lang string, source string, n_words long, row string"
WORDS = "the quick brown fox jumps over a lazy dog while éclair señor Straße 42 naïve tea's i've".split()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    long = [" ".join(draw.choices(WORDS, k=draw.randint(5, 80))) for _ in range(40)]
    return [*long, long[0], long[0] + " again", long[1].upper(), None, "", "  \t\n", "one", "?!", "漢字 " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns that clash with those the operators add, nulls, copies, a repeated row and a very long text."""
    rows = [(i, text, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], 7, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_librarys(docs, empty):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    for row in tokens.count_tokens(docs, vocabulary).collect():
        text = row.row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert tokens.count_tokens(empty, vocabulary).count() == 0
    count = tokens.token_counter(vocabulary, tokens.whole_tokens(vocabulary))
    draw = random.Random(1)
    for _ in range(3000):
        parts = ["a", "'s", "'", "E", " ", "\t", "\x1c", "é", "Σ", "İ", "1", "<|endoftext|>", "<|", "漢", " ", "!", "́"]
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert count(text.encode()) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_archives_round_trip(spark):
    page = "<p>" + "ü\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/1", page), (2, None, page), (3, "http://a/ 3\r\nX: y", page), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", "z" * 2000), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    listed = archives.write_archives(pages)
    read = {r.page_id: r for r in archives.read_archives(listed).collect()}
    assert len(read) == len(rows)
    for page_id, _, html in rows:
        body, record = (html or "").encode(), read[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", 3) if page_id in (1, 2, None) else ("response", None))
        assert record.payload is None if page_id in (1, 2, None) else bytes(record.payload) == body
    assert archives.read_archives(archives.write_archives(pages.limit(0))).count() == 0


def test_shards_are_contiguous_and_even(docs, empty, spark):
    rows = spark.range(3000).select("id", (F.col("id") % 97 + 16).alias("size"))
    placed = shards.shard_rows(rows, ["id"], 7).orderBy("id").collect()
    assert [r.shard for r in placed] == sorted(r.shard for r in placed)
    share = sum(r.size for r in placed) / 7
    for shard in range(7):
        mine = [r for r in placed if r.shard == shard]
        assert abs(sum(r.size for r in mine) - share) <= 2 * 112
        assert [r.slot for r in mine] == list(range(len(mine)))
    assert Counter(r.doc_id for r in shards.shard_documents(docs, 4).collect()) == Counter(r.doc_id for r in docs.collect())
    assert shards.shard_documents(empty, 4).count() == 0 and shards.shard_rows(rows.limit(0), ["id"], 4).count() == 0


def test_mix_reaches_targets(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100, 3), ("b", 1000, 1), (None, 500, 2)], "source string, source_size long, weight int")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, 1.5, 2.0).collect()}
    assert targets == pytest.approx({"a": 200.0, None: 1000.0, "b": 1200.0})
    many = spark.range(20_000).selectExpr("id doc_id", "'w w w' text", "if(id % 4 = 0, 'a', 'b') source")
    taken = mixing.mixed_sizes(many, [3, 1]).groupBy("target").agg(F.sum("taken").alias("taken"), F.max("taken").alias("most")).collect()
    for row in taken:
        assert row.taken == pytest.approx(row.target, rel=0.03) and row.most <= 6
    planned = {(r.doc_id, r.taken) for r in mixing.mixed_sizes(docs, [3, 1, 2]).where("taken > 0").collect()}
    mixed = mixing.mix_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.where("text rlike '[^ \t\n]'").collect()} == {i for i, _ in planned}
    assert mixing.mix_documents(empty, [3, 1, 2]).count() == 0


def test_licence_notices_are_found(spark, empty):
    plain = [f"{a} {b} {c} in plain words" for a in WORDS for b in WORDS for c in WORDS[:4]]
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0."]
    rows = [(i, text) for i, text in enumerate(plain)] + [(5000 + i, f"first line\n{text}\r\nlast") for i, text in enumerate(notices)]
    found = licences.licence_notices(spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string"))
    assert {(r.doc_id, r.line, r.family) for r in found.collect()} == {(5000, 1, "MIT"), (5001, 1, "Apache"), (5002, 1, "CC BY-NC")}
    assert licences.licence_notices(empty).count() == 0


def test_notices_unlike_the_listed_families_are_found(spark):
    plain = [f"{a} {b} {c} in plain words" for a in WORDS for b in WORDS for c in WORDS[:4]]
    notices = {"All rights reserved.": "rights reserved", "Reproduction is prohibited without permission of the copyright holder.": "unknown"}
    found = licences.licence_notices(spark.createDataFrame(list(enumerate([*plain, *notices])), "doc_id long, text string"))
    assert {r.paragraph: r.family for r in found.collect()} == notices


def test_licences_with_like_notices_are_told_apart(spark):
    plain = [f"{a} {b} {c} in plain words" for a in WORDS for b in WORDS for c in WORDS[:4]]
    notices = {
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL", "Licensed under CC BY-SA 4.0.": "CC BY-SA",
        "Licensed under CC BY-ND 4.0.": "CC BY-ND", "Licensed under CC BY 4.0.": "CC BY", "Licensed under CC0 1.0.": "CC0",
        "This file is not licensed under the MIT License.": "unknown", "SPDX-License-Identifier: Apache-2.0": "Apache",
        "This work is licensed under the GNU General Public License, version 3.": "GPL"}
    found = licences.licence_notices(spark.createDataFrame(list(enumerate([*plain, *notices])), "doc_id long, text string"))
    assert {r.paragraph: r.family for r in found.collect()} == notices


@pytest.mark.parametrize("block_words", [20, 2_000_000])
def test_passages_equal_a_window_search(spark, docs, texts, empty, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    items = [("a", texts[2]), ("b", "Lazy, DOG"), ("c", None), ("d", texts[3]), ("e", texts[3]), (None, "one")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for key, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 12)) if own else ():
            windows[tuple(own[at:at + 13])].add(key)
    found = contamination.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    for row in found.collect():
        own, hits, keys = words(row.row.text), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hits |= set(range(at, at + len(window)))
                    keys |= of
        assert (row.n_words, set(row.hit_words), set(row["items"])) == (len(own), hits, keys - {None})
        within = lambda part: any(part == other[at:at + len(part)] for other in map(words, dict(items).values()) for at in range(len(other)))
        assert (row.longest is None) == (not hits)
        if hits and len(own) < 200:
            a, n = row.longest.first_word, row.longest.words
            assert within(own[a:a + n]) and hits >= set(range(a, a + n)) and n >= min(map(len, windows))
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert contamination.without_benchmark(docs, nothing).count() == docs.count()
    assert contamination.without_benchmark(empty, nothing).columns == empty.columns


def test_a_shared_opening_is_searched_once():
    opening = [b"o%d" % i for i in range(20)]
    items = [(f"i{i:03}", [*opening, *(b"x%d.%d" % (i, j) for j in range(10))]) for i in range(300)]
    tests = contamination.passages_of([*items, ("short", [b"o3", b"o4"]), (None, opening), ("none", [])], 13)
    assert len(tests.rows) == 8 + 300 * 10 + 1 and len(tests.item_lists) == 302
    texts = [[b"a", *opening, b"b"], [b"o3", b"o4", b"o3"], [b"a"], [*items[7][1][5:], b"o1"], []]
    found = contamination.search_shard(texts, tests)
    everywhere = [*(key for key, _ in items), "short"]
    assert found[0][:2] == (list(range(1, 21)), everywhere) and (found[0][2]["words"], found[0][2]["first_word"]) == (20, 1)
    assert found[1][:2] == ([0, 1], ["short"]) and found[2] is None and found[4] is None
    assert found[3] == (list(range(25)), everywhere[:-1], {"words": 25, "item": "i007", "first_word": 0})


def test_the_longest_match_is_found_across_overlapping_items():
    draw = random.Random(3)
    for _ in range(100):
        items = [(str(i), [b"%d" % draw.randrange(2) for _ in range(draw.randint(1, 30))]) for i in range(4)]
        tests = contamination.passages_of(items, 3)
        run = [b"%d" % draw.randrange(2) for _ in range(40)]
        held = lambda part: any(part == own[at:at + len(part)] for _, own in items for at in range(len(own)))
        best = max((n for n in range(41) for at in range(41 - n) if held(run[at:at + n])), default=0)
        assert contamination.longest_match([np.array([tests.numbers.get(word, 0) for word in run])], tests)[0] == best


def test_dense_groups_of_vectors_are_not_copied_to_many_leaves():
    draw = np.random.default_rng(5)
    centre = draw.standard_normal(64)
    dense = centre / np.linalg.norm(centre) + draw.standard_normal((6000, 64)) * 0.012
    vectors = np.concatenate([dense, draw.standard_normal((6000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    row, _ = embeddings.leaves_of(vectors, embeddings.grow_forest(vectors[::3], 9, 0.98))
    assert np.bincount(row).mean() < 4 * embeddings.TREES and np.bincount(row)[:6000].mean() < 4 * embeddings.TREES


def test_storage_addresses():
    assert archives.open_store("file:///tmp/a")[1] == archives.open_store("/tmp/a")[1] == "/tmp/a"
    assert archives.open_store("s3a://bucket/a?region=eu-west-1")[1] == "bucket/a"


def _lowest(pairs, nodes):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", 60)
    monkeypatch.setattr(embeddings, "PART_ROWS", 40)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((100, 16))
    vectors = np.concatenate([centres[draw.integers(0, 100, 500)] + draw.standard_normal((500, 16)) * 0.08, np.repeat(centres[:1], 30, 0)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, rows[0][1], None), (1005, [], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(530)[:, None] % 2 == np.arange(530) % 2) & ~np.eye(530, dtype=bool)
    lowest = _lowest(zip(*np.nonzero(near)), range(530))
    found = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")).collect()}
    counted = np.array([found[i].n_links for i in range(530)])
    assert (counted <= near.sum(axis=1)).all() and counted.sum() >= 0.98 * near.sum()
    assert np.mean([found[i].component_id == lowest[i] for i in range(530)]) > 0.98
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _, _ in odd)


def test_near_duplicates_equal_all_pairs(spark, docs, texts, empty, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 3)
    ids = {i: simhash.fingerprint((text or "").encode(), 4) % (1 << 64) for i, text in enumerate(texts)}
    lowest = _lowest([(a, b) for a in ids for b in ids if (ids[a] ^ ids[b]).bit_count() <= 4], ids)
    found = simhash.near_duplicates(docs, 4, 4).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{ids[i]:016x}", lowest[i]) for i in ids}
    assert simhash.near_duplicates(empty).count() == 0


def test_grid_connects_every_near_pair(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(300)]
    near = [x ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 4))) for x in base]
    signed = [x - (1 << 64) if x >> 63 else x for x in {*base, *near}]
    links = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4).collect()
    lowest = _lowest([(r.one % (1 << 64), r.other % (1 << 64)) for r in links], {*base, *near})
    assert all(lowest[a] == lowest[b] for a, b in zip(base, near))


def test_languages_are_told_apart(spark, docs, empty):
    draw = random.Random(4)
    parts = {"en": ["th", "ing", "wh", "er", "ou"], "de": ["sch", "ung", "ei", "ä", "ber"], "fr": ["eau", "é", "que", "oi", "ment"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(12))
    rows = [(lang, make(lang)) for lang in parts for _ in range(150)]
    model = language.train(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    held_out = [(lang, make(lang)) for lang in parts for _ in range(50)]
    assert np.mean([language.identify(text.encode(), model)[0] == lang for lang, text in held_out]) > 0.95
    found = {r.row.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(0 <= r.score <= 1 and (r.lang_pred == "und") == (not any(map(str.isalpha, r.row.text or ""))) for r in found.values())
    assert language.identify_languages(docs, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_text_scores(docs, empty, monkeypatch):
    monkeypatch.setattr(ngram_lm, "FREQUENT_WORDS", 5)
    split = lambda text: re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split() + [b" "]
    counts = Counter(word for row in docs.where("doc_id % 2 = 0").collect() for word in split(row.text))
    total, distinct = sum(counts.values()), len(counts)
    for row in ngram_lm.score_texts(docs, docs.where("doc_id % 2 = 0")).join(docs.select("doc_id", "text").distinct(), F.col("row.doc_id") == F.col("doc_id")).collect():
        own = split(row.text)
        base = sum(np.log10((counts[word] + 1) / (total + distinct + 1)) for word in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word in counts for word in own), total)
        assert row.base_score == pytest.approx(base) and row.score <= 0
    assert ngram_lm.score_texts(docs, empty).where("n_known > 0").count() == 0


@pytest.mark.parametrize("filter_bytes, error", [(0, 1e-4), (20_000, 0.04)])  # the filter rounds counts, the table doesn't
def test_text_scores_count_what_the_filter_has_no_room_for(spark, monkeypatch, filter_bytes, error):
    monkeypatch.setattr(ngram_lm, "FILTER_BYTES", filter_bytes)
    draw = random.Random(8)
    texts = [[f"w{int(draw.paretovariate(0.7)) % 3000}" for _ in range(100)] + [" "] for _ in range(300)]
    pairs = Counter(pair for own in texts for pair in zip([" ", *own], own))
    counts = Counter(word for own in texts for word in own)
    size = sum(counts.values()) + len(counts) + 1

    def likely(before, word):
        prior = ngram_lm.PRIOR * (counts[word] + 1) / size
        return np.log10((pairs[before, word] + prior) / (counts[before] + ngram_lm.PRIOR))

    docs = spark.createDataFrame([(i, " ".join(own[:-1])) for i, own in enumerate(texts)], "doc_id long, text string")
    for row in ngram_lm.score_texts(docs, docs).collect():
        own = texts[row.row.doc_id]
        assert row.score == pytest.approx(sum(map(likely, [" ", *own], own)), rel=error)


def test_count_filter_returns_quantised_counts():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2)
    counts = np.random.default_rng(2).integers(1, 50, 5000)
    held = ngram_lm.CountFilter(np.frombuffer(ngram_lm.CountFilter.filled(keys, counts, 60_000), np.uint8).reshape(1, -1))
    found = held.counts(keys)
    assert np.mean(np.abs(found - counts) <= counts * 0.5) > 0.95 and np.mean(held.counts(keys + np.uint64(1)) > 0) < 0.1


def test_components_and_meeting_parts(spark):
    draw = random.Random(6)
    pairs = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(500 + i, 501 + i) for i in range(60)]
    lowest = _lowest(pairs, {x for pair in pairs for x in pair})
    found = graph.components(spark.createDataFrame([*pairs, (None, 1)], "node long, toward long")).collect()
    assert {r.node: r.component for r in found} == {a: b for a, b in lowest.items() if a != b}
    parts = groups.meeting_parts(spark.range(50).withColumn("key", F.lit(1)), ["key"], "id", 10).collect()
    members = defaultdict(set)
    for row in parts:
        members[row.one, row.other].add(row.id)
    assert all(any({a, b} <= part for part in members.values()) for a in range(50) for b in range(50))

"""Document ranking, vector clusters and quality rules against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyline.llm import clusters, quality_rules, search

WORDS = "the quick Brown fox jumps over a lazy dog's while éclair señor Straße 42 naïve x-ray und 漢字".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join(draw.choices(WORDS, weights=range(1, len(WORDS) + 1), k=draw.randint(3, 90))) for _ in range(70)]
    return [*made, made[0], made[0], None, "", " \t\n", "?!", "the", "a b c a b c a b c", "one\ntwo\n\none\n one\n",
            "long text " * 20_000, "été\x0bÉTÉ \U0001f600 #<&>|"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids with a null among them, a repeated row, and columns named like those that are added."""
    rows = [(None if i == 5 else i, text, "x", 1.5) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, row string, score double").cache()


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def plain_ranking(documents, queries, top):
    counted = [(doc_id, Counter(TERM.findall(lower(text)))) for doc_id, text in documents]
    number, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, counts in counted:
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + 20 * (50 + 50 * counts.total() * number // total)))
                        for term in set(TERM.findall(lower(text))) if term in counts)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return Counter(rows)


@pytest.mark.parametrize("block_terms, places", [(200_000, 1 << 26), (3, 8)])
def test_ranking_equals_scoring_everything(spark, docs, monkeypatch, block_terms, places):
    """Also with queries in many blocks, and with terms that share places in the sketch."""
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(search, "place", lambda term: len(term) % places)
    asked = [(1, "The QUICK fox"), (2, "naïve x ray"), (2, "naïve x ray"), (3, None), (4, "--"), (5, "absent"), (None, "漢字 a long")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    ranked = search.rank_documents(docs, queries, top=12)
    expected = plain_ranking([(d.doc_id, d.text) for d in docs.collect()], [q for q in asked if q[1]], 12)
    assert Counter(map(tuple, ranked.collect())) == expected
    assert search.rank_documents(docs.limit(0), queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(1)
    centers = draw.normal(size=(4, 3))
    rows = [(i, (centers[i % 4] + draw.normal(size=3) / 5).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (300, rows[0][1]), (301, None), (302, [1.0, None, 2.0]), (303, [1.0, float("nan"), 0.0]),
             (304, [1.0]), (305, [0.0, float("inf"), 0.0]), (306, [0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fit = [(i, v) for i, v in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    whole = np.floor(256 * np.array([v for _, v in fit])).astype(int)
    order = sorted(range(len(fit)), key=lambda n: hashlib.sha256(f"2:{fit[n][0]}".encode()).hexdigest())
    now = whole[order[:6]].copy()
    distances = lambda: ((whole[:, None] - now) ** 2).sum(axis=2)
    for _ in range(5):
        nearest = distances().argmin(axis=1)
        for number in set(nearest.tolist()):
            now[number] = whole[nearest == number].sum(axis=0) // (nearest == number).sum()
    assigned, centroids = clusters.cluster_vectors(vectors, clusters=6, rounds=5, dimensions=3)
    expected = Counter(zip((i for i, _ in fit), distances().argmin(axis=1).tolist(), distances().min(axis=1).tolist()))
    assert Counter(map(tuple, assigned.collect())) == expected
    assert [row.centroid for row in centroids.orderBy("cluster").collect()] == now.tolist()
    few, _ = clusters.cluster_vectors(vectors.where("vec_id < 2"), clusters=6, rounds=2, dimensions=3)
    assert {row.distance for row in few.collect()} == {0}
    assert [part.count() for part in clusters.cluster_vectors(vectors.limit(0), 6, 5, 3)] == [0, 0]
    with pytest.raises(Exception, match="exceeds"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0, 0.0])], vectors.schema), 1, 1, 3)


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))


def test_rule_measures_equal_a_plain_version(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long")
    judged = quality_rules.judge_documents(docs, nothing).collect()
    assert len(judged) == docs.count()
    for found in judged:
        words, *_, repeated = measures = plain_measures(found.row.text)
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == measures
        assert found.base_failed == (words < 50 or 100 * repeated > 50 * words)
        assert found.score == 0 and found.kept == (not found.base_failed)  # nothing to compare with: only the rules count
    assert quality_rules.judge_documents(docs.limit(0), nothing).count() == 0


def test_documents_unlike_trusted_ones_go(spark):
    """Made-up prose and the same prose with symbols after every word; a third of the prose texts is trusted."""
    draw = random.Random(7)
    prose = [" ".join(draw.choices([f"{a}{b}" for a in WORDS for b in WORDS], k=80)) for _ in range(600)]
    rows = [(i, text if i % 4 else text.replace(" ", "$$ ")) for i, text in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_rules.judge_documents(docs, docs.where("doc_id % 4 = 1").select("doc_id")).collect()
    assert {row.row.doc_id for row in judged if row.kept} == {i for i in range(600) if i % 4}

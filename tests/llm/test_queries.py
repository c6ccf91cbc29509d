"""The registered corpus queries and the pipeline over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib

import pytest

import corpus_pipeline
from tallyline.llm import language, queries

SYLLABLES = {"en": ["th", "ing", "wh", "er", "ou"], "de": ["sch", "ung", "ei", "ä", "ber"], "eu": ["tx", "ak", "zk", "rri", "eta"]}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark):
    """200 documents in sources of very unequal size; copies, a benchmark passage, null and empty texts among them."""
    draw, folder = random.Random(9), tempfile.mkdtemp(prefix="corpus-")
    items = [(n, made(draw, "en", 30)) for n in range(3)] + [(3, "Two words")]
    texts = [made(draw, draw.choice(["en", "de"]), draw.choice([20, 60, 900])) for _ in range(200)]
    texts[10:14] = [texts[0], items[0][1] + " " + made(draw, "en", 40), None, "?! 12"]
    docs = [(n, text, None if n % 5 == 0 else "en" if "th" in (text or "") else "de", ["a", "b", "c", None][min(3, draw.randrange(12) // 3)], 1)
            for n, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {doc[0]: doc for doc in docs}, items


def test_mix_comes_near_every_target(spark, tables):
    folder, docs, _ = tables
    rows = queries.source_mix(spark, folder).collect()
    assert len(rows) == len(docs)
    for target in {r.target for r in rows}:
        mine = [r for r in rows if r.target == target]
        assert sum(r.taken for r in mine) == pytest.approx(target, rel=0.05)
        assert all(r.taken <= 2 * r.size for r in mine)


def test_benchmark_passages_by_document(spark, tables):
    folder, docs, items = tables
    windows = {}
    for item, text in items:
        words = WORD.findall(text.lower())
        for start in range(max(1, len(words) - 12)):
            windows.setdefault(tuple(words[start:start + 13]), set()).add(str(item))
    for row in queries.benchmark_passages(spark, folder).collect():
        words = WORD.findall((docs[row.doc_id][1] or "").lower())
        hit, found = set(), set()
        for window, own in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start:start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    found |= own
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_languages_by_document(spark, tables):
    folder, docs, _ = tables
    for row in queries.document_languages(spark, folder).collect():
        _, text, lang, *_ = docs[row.doc_id]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.lang_pred == ("und" if not re.search(r"[^\W\d_]", text or "") else lang or row.lang_pred)


def test_a_rare_language_is_recognised(spark):
    """One document in a thousand, beside common languages whose frequent words fill their own part of the model."""
    draw = random.Random(2)
    rows = [("eu" if n % 1000 == 0 else draw.choice(["en", "de"]), n) for n in range(4000)]
    labelled = spark.createDataFrame([(lang, made(draw, lang, 30)) for lang, _ in rows], "lang string, text string")
    model = language.train(labelled, documents=500, words=50, ngrams=50)
    assert [language.identify(made(draw, "eu", 20).encode(), model)[0] for _ in range(20)] == ["eu"] * 20


def test_pipeline_keeps_clean_documents(spark, tables):
    folder, docs, _ = tables
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    identified = corpus_pipeline.keep_identified(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    assert {r.doc_id for r in identified} == set(docs) - {12, 13}
    assert all(r.lang == (docs[r.doc_id][2] or r.lang) and r.lang for r in identified)
    assert not {10, 11, 12, 13} & {r.doc_id for r in result.collect()}
    unlabelled = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "doc_id", "text", "cast(null as string) lang", "source", "n_chars")
    assert corpus_pipeline.keep_identified(spark, unlabelled, folder).count() == len(docs) - 2

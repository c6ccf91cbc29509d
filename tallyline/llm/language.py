"""Language identification that knows words first and falls back to parts of words.

A word met in training is scored by how frequent it is in each language.  An unseen word is
scored by its character n-grams instead: the longest ones of which any is known, then shorter
and shorter ones, down to single letters.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.working import annotate_texts, stored

#: Every ASCII character that isn't a lower-case letter ends a word.
WORD_BYTES = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(0x100))
LONGEST_NGRAM = 5
#: Share of the evidence that a word outside a language's counts keeps there.
SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language: one row for each word and n-gram."""

    languages: list[str]
    words: dict[bytes, int]
    ngrams: dict[bytes, int]
    scores: np.ndarray


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and non-ASCII characters."""
    return text.decode().lower().encode().translate(WORD_BYTES).split()


def ngrams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with a blank on either side, those of blanks alone left out."""
    padded = f" {word} "
    return [part for part in (padded[i:i + n] for i in range(len(padded) - n + 1)) if part.strip()]


def _frequent(counts: DataFrame, name: str, most: int) -> pa.Table:
    """Counts per language of all entries that are among the ``most`` most frequent ones of some language."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), name)
    chosen = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(name).distinct()
    return counts.join(chosen, name, "left_semi").select(F.col(name).alias("entry"), "lang", "n").toArrow()


def _log_frequencies(table: pa.Table, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The entries of a table, and for each its log frequency in every language."""
    entries = table["entry"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(entries.dictionary), len(languages)), np.float32)
    counts[entries.indices.to_numpy(), pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()] = table["n"].to_numpy()
    return entries.dictionary.to_pylist(), np.log((counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * max(1, len(counts))))


def train(labelled: DataFrame, documents: int = 5_000, words: int = 12_000, ngrams: int = 2_500,
          text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from about ``documents`` labelled documents of each language, drawn by a hash of their text.

    The model holds each language's ``words`` most frequent words, and of each length from 1 to 5 its
    ``ngrams`` most frequent character n-grams.  A rare language thus has as much room as a common
    one, and the model's size depends on the number of languages only.  Rows without a text or a
    language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = stored(rows.groupBy("lang").count(), "languages")
    share = F.least(F.lit(1.0), F.lit(float(documents)) / F.col("count"))
    sample = rows.join(sizes, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    word = F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")
    counts = stored(sample.select("lang", word).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    tables = [_frequent(counts, "word", words)]
    for n in range(1, LONGEST_NGRAM + 1):
        starts = F.sequence(F.lit(1), F.length(padded) - n + 1)
        parts = F.explode(F.transform(starts, lambda i, n=n: F.substring(padded, i, F.lit(n)))).alias("part")
        found = counts.where(F.length(padded) >= n).select("lang", "n", parts).where("trim(part) != ''")
        tables.append(_frequent(found.groupBy("lang", "part").agg(F.sum("n").alias("n")), "part", ngrams))
    languages = sorted({name for table in tables for name in table["lang"].unique().to_pylist()})
    named, scores = zip(*(_log_frequencies(table, languages) for table in tables))
    entries = [entry.encode() for names in named for entry in names]
    known = len(named[0])
    return LanguageModel(languages, {key: i for i, key in enumerate(entries[:known])},
                         {key: i for i, key in enumerate(entries[known:], known)}, np.concatenate(scores))


def identify(text: bytes, model: LanguageModel) -> tuple[str | None, float]:
    """The likeliest language and its probability among those learned.

    Without a letter it is ``und`` with 0, and nothing (None) with 0 if no language was learned.
    """
    if not any(map(str.isalpha, text.decode())):
        return "und", 0.0
    if not model.languages:
        return None, 0.0
    # How often each row of the model applies; long texts use the same rows again and again.
    used: Counter[int] = Counter()
    for word, count in Counter(words_of(text)).items():
        if (row := model.words.get(word)) is not None:
            used[row] += count
            continue
        for n in range(LONGEST_NGRAM, 0, -1):
            if known := [row for part in ngrams_of(word.decode(), n) if (row := model.ngrams.get(part.encode())) is not None]:
                for row in known:
                    used[row] += count / len(known)
                break
    score = np.fromiter(used.values(), float, len(used)) @ model.scores[np.fromiter(used, np.int64, len(used))]
    best = int(score.argmax())
    return model.languages[best], float(1 / np.exp(score - score[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each document, beside ``row`` with its own columns.

    Null texts and texts without a letter get ``und`` with score 0; a model that learned no language
    gives all others null.  Only the text is looked at.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)

    def annotate(texts: list[bytes]) -> list[pa.Array]:
        found = [identify(value, learned.value) for value in texts]
        return [pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]

    return annotate_texts(docs, text, "lang_pred string, score double", lambda: annotate)

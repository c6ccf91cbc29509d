"""Token counts of whole texts, merging only the words that are not tokens themselves.

Most words of a text are a single token.  Which ones is a property of the vocabulary, so it is
proved once before the corpus is read: every vocabulary string is encoded on its own, and those
that come back as one token go into a table.  While counting, a word found in that table adds
one; only other words go through the merges.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyline.llm.working import annotate_texts

#: Counts kept per task for words seen before; the table starts afresh when it is full.
REMEMBERED_WORDS = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies use for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in printable else next(spare)) for byte in range(0x100)}


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Words that the tokenizer encodes as exactly one token, found by encoding its vocabulary."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    suffix = json.loads(tokenizer_json)["model"]["end_of_word_suffix"] or ""
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    found = set()
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        letters = entry.removesuffix(suffix)
        if letters and entry.endswith(suffix) and len(tokenizer.model.tokenize(letters)) == 1:
            try:
                found.add(bytes(byte_of[letter] for letter in letters).decode())
            except UnicodeDecodeError:
                continue  # part of a character, never a whole word
    return frozenset(found)


class _Counts(dict):
    """Tokens per white-space separated chunk, worked out when a chunk is first met."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]) -> None:
        super().__init__()
        split = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = regex.compile(split["pattern"]["Regex"]).findall
        self._normalize, self._merge = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize
        self._whole, self._letters = whole, byte_letters()

    def __missing__(self, chunk: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = chunk.decode()
        words = self._words(text.lower() if text.isascii() else self._normalize(text))
        self[chunk] = count = sum(1 if word in self._whole else self._merged(word) for word in words)
        return count

    def _merged(self, word: str) -> int:
        return len(self._merge(word.encode().decode("latin-1").translate(self._letters)))


def token_counter(tokenizer_json: str, whole: frozenset[str]):
    """A function from a text's UTF-8 bytes to its number of tokens, as the tokenizer's library counts.

    The tokenizer must split words off by a pattern that never spans white space, as word-level
    byte-pair vocabularies do.  A special token spelled out in a text counts as that one token.
    """
    counts = _Counts(tokenizer_json, whole)
    special = sorted((t["content"].encode() for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
    specials = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")

    def count(text: bytes) -> int:
        pieces = specials.split(text)
        return len(pieces) - 1 + sum(sum(map(counts.__getitem__, piece.split())) for piece in pieces)

    return count


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to each document, beside ``row`` with its own columns.

    One row per input row, repeated rows included; null and empty texts have no bytes and no
    tokens.  The tokenizer travels with the tasks, so executors need no vocabulary files.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_json))

    def prepare():
        count = token_counter(tokenizer_json, whole.value)
        return lambda texts: [
            pa.array([len(text) for text in texts], pa.int64()), pa.array([count(text) for text in texts], pa.int64())]

    return annotate_texts(docs, text, "n_bytes long, n_tokens long", prepare)

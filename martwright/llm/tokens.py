"""Token ids of texts, with a tokenizer file of the `tokenizers` library.

A tokenizer of these kinds never joins a word to the white space or punctuation
after it, so a text's ids are the ids of its words (each with the white space
before it), one after another. Words repeat far more often than texts, so each
worker keeps the ids of the words it has met. A new word of Latin letters is one
piece to the tokenizer's model and goes there without the steps around it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from hashlib import sha256
from struct import pack

import numpy as np
from pyspark.sql import SparkSession

from martwright.llm.words import keep_one

#: A run of letters and digits before ASCII punctuation, white space or the end;
#: else all up to the next white space. The lower case of İ ends in a mark that
#: counts as punctuation, so nothing is cut after it.
_CHUNK = re.compile(r"[ \n]*[^\W_]+(?<!İ)(?![^ \n!-/:-@\[-`{-~])|[ \n]*[^ \n]+|[ \n]+")
#: Words whose letters reach the model one by one, whatever stands beside them.
_LATIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: White space at which this module doesn't cut; texts that hold it are encoded whole.
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: Words kept in a worker's memory before it is emptied.
CACHE_WORDS = 1_500_000


class Letters(dict):
    """How a tokenizer presents a character to its model, for `str.translate`."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalizer = self.tokenizer.normalizer
        letter = normalizer.normalize_str(chr(code)) if normalizer else chr(code)
        self[code] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self[code]


class WordIds(dict):
    """The ids of the words met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer):
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize
        self.letters = Letters(tokenizer)

    def __missing__(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            ids = [token.id for token in self.tokenize(word.translate(self.letters))]
        else:
            ids = self.encode(word, add_special_tokens=False).ids
        self[word] = packed = pack(f"<{len(ids)}I", *ids)
        return packed


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, followed by an end id."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end = pack("<I", end_id)
        self.known = WordIds(self.tokenizer)

    def __call__(self, text: bytes) -> bytes:
        decoded = text.decode()
        if _OTHER_SPACE.search(decoded):
            ids = self.tokenizer.encode(decoded, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes() + self.end
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, _CHUNK.findall(decoded))) + self.end


def text_encoder(spark: SparkSession, tokenizer_file: str, end_id: int) -> Callable[[bytes], bytes]:
    """A function for tasks that encodes one text. Only the driver reads the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    name, definition = f"{sha256(text.encode()).hexdigest()} {end_id}", spark.sparkContext.broadcast(text)

    def encode(text: bytes) -> bytes:
        return keep_one(name, lambda: Encoder(definition.value, end_id))(text)

    return encode

"""Word splitting and 64-bit hashing shared by the text operators.

All functions work on UTF-8 bytes: the separators are ASCII, so a byte-wise
split gives the same words as a split of the decoded text, without decoding it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes that belong to a benchmark word: digits, ASCII letters, all non-ASCII bytes.
_ITEM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)

#: Words kept in a worker's hash cache before it is emptied.
CACHE_WORDS = 500_000


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def plain_words(text: bytes) -> list[bytes]:
    """Maximal runs without ASCII white space (space, tab to carriage return)."""
    return text.split()


def lower_words(text: bytes) -> list[bytes]:
    """As `plain_words`, with A-Z lower-cased and other letters unchanged."""
    return text.lower().split()


def item_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, ASCII letters and non-ASCII characters."""
    return text.translate(_ITEM_BYTES).split()


class WordHashes(dict):
    """Memoised 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_kept: dict[str, object] = {}


def keep_one(name: str, make: Callable[[], object]) -> object:
    """A worker's cache by name, made when it is missing.

    A worker serves one stage after another; it holds the cache of the latest
    only, so that its memory doesn't add up.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


def release_kept() -> None:
    """Give a worker's cache back to the system; for stages that work without one."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()


def cached_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, remembered from task to task."""
    return keep_one("hashes", WordHashes).of(words)


def mix(h: np.ndarray) -> np.ndarray:
    """Finaliser of a 64-bit hash: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of each n consecutive word hashes."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(count, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(h)


def slices(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """(begin, end) of runs of texts that hold about `size` bytes each."""
    begin, held = 0, 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or end == len(texts):
            yield begin, end
            begin, held = end, 0


def map_texts(
    df: DataFrame,
    keep: list[str],
    text_col: str,
    row: Callable[[bytes], Iterable[tuple]],
    added: str,
) -> DataFrame:
    """Apply `row` to every text; it yields the `added` columns of any number of output rows.

    The columns in `keep` are carried through as they are, nulls and all.
    """
    kept = df.select(*keep)
    new = T.StructType.fromDDL(added)
    schema = T.StructType(kept.schema.fields + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin, rows = [], []
            for i, text in enumerate(batch.column(batch.num_columns - 1)):
                for values in row(text.as_py()):
                    origin.append(i)
                    rows.append(values)
            take = pa.array(origin, pa.int64())
            columns = [c.take(take) for c in batch.columns[:-1]]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*keep, utf8(text_col).alias("__text")).mapInArrow(run, schema)


def filter_rows(df: DataFrame, text_col: str, keep: Callable[[list[bytes]], Iterable[bool]]) -> DataFrame:
    """The rows whose text `keep` accepts, with all columns; it gets a batch of texts at a time."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(list(keep(texts)), pa.bool_()))

    return df.mapInArrow(run, df.schema)

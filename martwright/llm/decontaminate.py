"""Benchmark decontamination: documents that contain passages of test items.

The benchmark is normalised to words and cut into windows of `n` consecutive
words; an item with fewer words is one shorter window. The windows form a hash
set that is broadcast to the tasks, which slide over each document once: a
rolling hash finds candidate positions and the words themselves verify them.

The broadcast is bounded: a block holds at most `block_windows` windows, and a
larger benchmark is handled block after block, so its size never decides
whether a task fits in memory.

Defined cases: null or empty texts have no words and are clean; an item without
words matches nothing; a null item id marks words but is not listed; repeated
rows each get their own result; texts of any length are scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import filter_rows, item_words, map_texts, mix
from martwright.session import ensure_checkpoint_dir

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")


class WindowSet:
    """Windows of test items, searchable by the words of a document."""

    def __init__(self, windows: list[tuple[bytes, list[str]]]):
        self.word_ids: dict[bytes, int] = {}
        self.items: dict[bytes, list[str]] = {}
        by_length: dict[int, list[np.ndarray]] = {}
        for text, items in windows:
            words = text.split()
            ids = np.array(
                [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words], np.uint32
            )
            self.items[ids.tobytes()] = items
            by_length.setdefault(len(ids), []).append(ids)
        self.hashes = {
            n: np.unique(self._rolling(np.concatenate(rows), n)[::n])
            for n, rows in by_length.items()
        }

    @staticmethod
    def _rolling(ids: np.ndarray, n: int) -> np.ndarray:
        count = len(ids) - n + 1
        h = np.zeros(count, np.uint64)
        for i in range(n):
            h = h * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + count]
        return mix(h)

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a window, and the items the windows belong to."""
        hit, found = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.uint32, len(words))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for n, hashes in self.hashes.items():
            starts = np.flatnonzero(known[n:] - known[:-n] == n) if len(ids) >= n else []
            if len(starts):
                starts = starts[np.isin(self._rolling(ids, n)[starts], hashes)]
            for start in starts:
                items = self.items.get(ids[start : start + n].tobytes())
                if items is not None:
                    hit[start : start + n] = True
                    found.update(items)
        return hit, found


def benchmark_windows(
    benchmark: DataFrame, n: int = 10, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """(window, items): each distinct window with the ids of the items that hold it."""

    def cut(text: bytes) -> Iterator[tuple]:
        words = item_words(text)
        for i in range(max(1, len(words) - n + 1) if words else 0):
            yield (b" ".join(words[i : i + n]),)

    named = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    rows = map_texts(named, ["item"], "text", cut, "window binary")
    return rows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _blocks(benchmark: DataFrame, n: int, block_windows: int) -> Iterator[Broadcast]:
    """The benchmark's windows in parts of about `block_windows`, each broadcast on its own."""
    spark = benchmark.sparkSession
    ensure_checkpoint_dir(spark)
    windows = benchmark_windows(benchmark, n).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        rows = [(bytes(r["window"]), r["items"]) for r in part.toLocalIterator()]
        yield spark.sparkContext.broadcast(WindowSet(rows))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    n: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_windows: int = 500_000,
) -> DataFrame:
    """One row per document: its id, n_words, the positions of the words inside a
    benchmark window (`hit_words`) and the sorted ids of the items found (`items`)."""
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col), F.col(text_col).alias("text")
    )

    def scan(windows: Broadcast) -> DataFrame:
        def one(text: bytes) -> list[tuple]:
            words = item_words(text)
            hit, items = windows.value.hits(words)
            return [(len(words), np.flatnonzero(hit).tolist(), sorted(items))]

        added = "n_words bigint, hit_words array<bigint>, items array<string>"
        return map_texts(rows, ["row", id_col], "text", one, added)

    found = [scan(windows) for windows in _blocks(benchmark, n, block_windows)]
    if len(found) == 1:
        return found[0].drop("row")
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("row")
        .agg(F.first(id_col).alias(id_col), F.first("n_words").alias("n_words"), merged("hit_words"), merged("items"))
        .drop("row")
    )


def remove_documents(
    documents: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text", block_windows: int = 500_000
) -> DataFrame:
    """The documents without any benchmark window; columns and other rows are unchanged."""
    for windows in _blocks(benchmark, n, block_windows):

        def clean(texts: list[bytes], windows=windows) -> list[bool]:
            return [not windows.value.hits(item_words(t))[0].any() for t in texts]

        documents = filter_rows(documents, text_col, clean)
    return documents


def remove_spans(
    documents: DataFrame, benchmark: DataFrame, n: int = 10, text_col: str = "text", block_windows: int = 500_000
) -> DataFrame:
    """The documents with every benchmark passage cut out of the text, a line break in its place."""
    for windows in _blocks(benchmark, n, block_windows):

        def cut(text: str | None, windows) -> str | None:
            raw = (text or "").encode()
            hit, _ = windows.value.hits(item_words(raw))
            if not hit.any():
                return text
            spans = [m.span() for m in _WORD.finditer(raw)]
            out, end = [], 0
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
            for first, after in edges.reshape(-1, 2):
                out.append(raw[end : spans[first][0]])
                end = spans[after - 1][1]
            return b"\n".join([*out, raw[end:]]).decode()

        at = documents.columns.index(text_col)

        def run(batches: Iterator[pa.RecordBatch], windows=windows, at=at) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                field = batch.schema.field(at)
                texts = pa.array([cut(t, windows) for t in batch.column(at).to_pylist()], field.type)
                yield batch.set_column(at, field, texts)

        documents = documents.mapInArrow(run, documents.schema)
    return documents

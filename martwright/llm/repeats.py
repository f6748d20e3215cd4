"""Removal of byte strings that occur more than once in a corpus, with suffix arrays.

Every byte that lies in a string of `least` bytes which also starts anywhere else,
in the same document or another, is removed. All occurrences go, the first included.

1. Each string of `least` bytes is represented by its anchor, the smallest hash of
   the shorter strings in it. Neighbouring strings mostly share it, so a text falls
   into runs of about 85 strings with one anchor. Equal strings have equal anchors.
2. Runs whose anchor occurs once are done: nothing in them repeats. If an anchor's
   runs are all the same, they repeat as a whole, however many there are.
3. Of the others, one copy of each different run is cut out of its document and
   dealt to groups by anchor. A suffix array of each group gives the maximal repeats
   in it, with all their occurrences.
4. An anchor with very many different runs (a common sentence in changing
   surroundings) would make an unbounded group. Its strings are counted one by one
   instead.

Defined cases: null, empty and short texts are kept; rows that share an id count as
one document and should hold the same text; a null id counts as an id of its own;
texts of any length are read whole; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.suffixes import repeated_spans
from martwright.llm.words import mix, utf8
from martwright.operators.skew import hot_keys, salted_join
from martwright.session import delete_folder, new_run_dir

#: Bytes of the strings whose hashes are anchors: a power of two.
ANCHOR = 32
#: Bytes of text in one suffix array, about, and of one anchor's runs at most.
GROUP_BYTES = 1 << 20
NO_ID = -(2**63)

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = "id bigint, start bigint, size bigint"


def anchors(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short strings at every position, and the smallest of them in each
    string of `least` bytes."""
    count = len(text) - least + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    hashes, width = _BYTE_HASHES[np.frombuffer(text, np.uint8)], 1
    while 2 * width <= min(ANCHOR, least):  # hashes of twice as many bytes, from two neighbours
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
    hashes = mix(hashes)
    smallest, width, wanted = hashes, 1, len(hashes) - count + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
    return hashes, smallest


def runs(text: bytes, least: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """(anchor, hash of the run's text, start, size, whether the anchor is in it twice)
    for the runs of strings with one anchor."""
    hashes, own = anchors(text, least)
    begins = np.flatnonzero(np.append(len(own) > 0, own[1:] != own[:-1]))
    sizes = np.diff(begins, append=len(own)) + least - 1
    # Only hashes as small as some anchor can be one.
    ordered, inner = np.sort(hashes[hashes <= own.max(initial=0)]), len(text) - len(hashes)
    repeated = set(ordered[1:][ordered[1:] == ordered[:-1]].tolist())
    for anchor, begin, size in zip(own[begins].tolist(), begins.tolist(), sizes.tolist()):
        twice = anchor in repeated and np.count_nonzero(hashes[begin : begin + size - inner] == np.uint64(anchor)) > 1
        digest = xxhash.xxh3_64_intdigest(text[begin : begin + size])
        yield anchor - (1 << 63), digest - (1 << 63), begin, size, twice


def _recurring(rows: DataFrame, key: str, twice: str = "false") -> DataFrame:
    """The keys that occur at more than one place or `twice` at one, and whether what they stand for varies."""
    ends = [f(c).alias(f"{name}_{c}") for c in ("id", "start", "digest") for name, f in (("min", F.min), ("max", F.max))]
    apart = lambda c: F.col(f"min_{c}") != F.col(f"max_{c}")
    found = rows.groupBy(key).agg(F.max(F.expr(twice)).alias("twice"), *ends).where(apart("id") | apart("start") | F.col("twice"))
    return found.select(key, (apart("digest") | F.col("twice")).alias("varied"))


def _holders(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The rows whose key was found; a key that very many rows share is split over tasks."""
    hot = hot_keys(rows, key)
    return rows.join(found, key) if hot is None else salted_join(rows, found, key, hot, ["id", "start"])


def _cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted` (anchor, id, start, size) with the `text` there."""
    places = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs"))):
                rows += [(p["anchor"], doc_id, p["start"], text[p["start"] : p["start"] + p["size"]]) for p in places]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "id", "start", "text"])

    # One row per id: rows that share an id hold the same text.
    return texts.join(places, "id").mapInArrow(cut, "anchor bigint, id bigint, start bigint, text binary").distinct()


def _in_groups(passages: DataFrame, least: int) -> DataFrame:
    """The maximal repeats among passages with the same anchor, from a suffix array per group."""
    size = passages.agg(F.sum(F.length("text"))).first()[0] or 0

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = list(repeated_spans(group["text"].tolist(), least))
        passage, start, length = np.array(found, np.int64).reshape(-1, 3).T
        return pd.DataFrame({"id": group["id"].to_numpy()[passage], "start": group["start"].to_numpy()[passage] + start, "size": length})

    group = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // GROUP_BYTES)).alias("group")
    return passages.groupBy(group).applyInPandas(search, _PLACE)


def _one_by_one(passages: DataFrame, least: int) -> DataFrame:
    """The strings that occur at more than one place in passages, by their hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, begin, text in zip(*(batch.column(c).to_pylist() for c in ("id", "start", "text"))):
                starts = range(len(text) - least + 1)
                columns = [[xxhash.xxh3_128_hexdigest(text[i : i + least]) for i in starts], [doc_id] * len(starts), [begin + i for i in starts]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "id", "start"])

    strings = passages.mapInArrow(split, "string string, id bigint, start bigint").withColumn("digest", F.lit(0))
    return _holders(strings, _recurring(strings, "string"), "string").select("id", "start", F.lit(least).cast("bigint").alias("size"))


def repeats(documents: DataFrame, least: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, size): spans of bytes that cover every string of `least` bytes which occurs more than once."""
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "repeats")
    texts = documents.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), utf8(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *run) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)) for run in runs(text, least)]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.bool_()]
            names = ["id", "anchor", "digest", "start", "size", "twice"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    # Stored, as finding the runs takes far longer than reading them again.
    places = "id bigint, anchor bigint, digest bigint, start bigint, size bigint, twice boolean"
    texts.mapInArrow(find, places).write.parquet(f"{folder}/found")
    found = spark.read.schema(places).parquet(f"{folder}/found")
    _recurring(found, "anchor", "twice").write.parquet(f"{folder}/anchors")
    _holders(found.drop("twice"), spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/runs")
    delete_folder(spark, f"{folder}/found")
    shared = spark.read.parquet(f"{folder}/runs")
    spans = [shared.where("not varied")]

    # Among an anchor's different runs, those with a copy repeat as a whole.
    varied = shared.where("varied").withColumn("run", F.struct("anchor", "digest")).drop("varied")
    copied = _recurring(varied, "run").drop("varied")
    spans.append(varied.join(copied, "run"))
    one = varied.groupBy("anchor", "digest").agg(F.min(F.struct("id", "start", "size")).alias("one")).select("anchor", "one.*")
    large = one.groupBy("anchor").agg((F.sum("size") > GROUP_BYTES).alias("large"))
    _cut_out(texts, one).join(large, "anchor").write.partitionBy("large").parquet(f"{folder}/passages")
    passages = spark.read.schema("anchor bigint, id bigint, start bigint, text binary, large boolean").parquet(f"{folder}/passages")
    spans += [_in_groups(passages.where("not large"), least), _one_by_one(passages.where("large"), least)]
    return spans[0].select("id", "start", "size").union(spans[1].select("id", "start", "size")).union(spans[2]).union(spans[3])


def remove_repeats(
    documents: DataFrame, least: int, id_col: str = "doc_id", text_col: str = "text", added: str = "kept"
) -> DataFrame:
    """All rows and columns but the text, and a struct `added`: the remaining `bytes` of
    the text, its number of bytes before (`before`), those removed (`removed`) and the
    `spans` that they formed.

    What remains is bytes, not text, as a repeat may begin or end within a character.
    """
    found = repeats(documents, least, id_col, text_col)
    found = found.groupBy(F.col("id").alias("__id")).agg(F.collect_list(F.struct("start", "size")).alias("__spans"))
    others = [c for c in documents.columns if c != text_col]
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID))
    joined = documents.withColumn("__text", utf8(text_col)).join(found, key == F.col("__id"), "left")
    counts = ("before", "removed", "spans")
    schema = documents.select(*others, F.expr(f"named_struct('bytes', binary(''), {', '.join(f'{c!r}, 0L' for c in counts)})").alias(added)).schema
    struct = pa.struct([("bytes", pa.binary()), *[(c, pa.int64()) for c in counts]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(*(c.to_pylist() for c in batch.columns[-2:])):
                change = np.zeros(len(text) + 1, np.int64)
                for span in spans or []:
                    change[min(span["start"], len(text))] += 1
                    change[min(span["start"] + span["size"], len(text))] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                begun = int((gone & ~np.append(False, gone[:-1])).sum()) if spans else 0
                rows.append({"bytes": kept, "before": len(text), "removed": len(text) - len(kept), "spans": begun})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(rows, struct)], names=schema.names)

    return joined.select(*others, "__text", "__spans").mapInArrow(cut, schema)

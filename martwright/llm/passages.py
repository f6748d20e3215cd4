"""Removal of passages that repeat across documents, with Aho-Corasick automata.

A window of 13 consecutive words that also starts in a document with a smaller
id is a repetition; every word that such a window covers is removed.

1. Each window is represented by its anchor, the eight consecutive words in it
   with the smallest hash. Neighbouring windows mostly share their anchor, so a
   document has about one anchor for four words. Anchors are packed into arrays and dealt
   to shards, which find those that several documents have.
2. Documents that share an anchor meet in the group of the first document that
   has it. Only the passages around shared anchors are sent there.
3. A large group, such as that of a licence text which many documents quote, is
   split into blocks. Each block gets a copy of the windows in it that start in
   a document with a smaller id in another block.
4. A block confirms which windows recur and compiles them into automata of a
   bounded number of windows each. All of the block's passages are streamed
   through them, which locates every occurrence, word for word.

A repeated window and its first occurrence have the same anchor, so they always
belong to one group, and each passage is sent about once.

Defined cases: null, empty and short texts have no windows and keep all words;
repetitions within one document stay; a null id counts as the smallest; rows
that share an id count as one document and should hold the same text; texts of
any length are processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.words import cached_hashes, mix, ngram_hashes, plain_words, slices, utf8
from martwright.session import new_run_dir

WINDOW, ANCHOR = 13, 8
#: Windows in one automaton.
AUTOMATON_WINDOWS = 50_000
#: Bytes of passages that one block of a group holds, about.
BLOCK_BYTES = 1 << 19
NO_ID = -(2**63)


def anchors(words: list[bytes]) -> np.ndarray:
    """The anchor of every window of a text."""
    grams = ngram_hashes(cached_hashes(words), ANCHOR)
    count = max(0, len(words) - WINDOW + 1)
    least = grams[:count].copy()
    for i in range(1, WINDOW - ANCHOR + 1):
        np.minimum(least, grams[i : i + count], out=least)
    return least


def _dealt(target: np.ndarray, parts: int, **columns: np.ndarray) -> dict[str, list]:
    """The columns as one row per part that `target` names, packed as bytes."""
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(parts + 1))
    some = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
    return {"part": some} | {k: [c[order[cuts[i] : cuts[i + 1]]].tobytes() for i in some] for k, c in columns.items()}


def _unpacked(rows: pd.DataFrame, **kinds: type) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(b"".join(rows[k]), kind) for k, kind in kinds.items())


def _shared_anchors(documents: DataFrame) -> DataFrame:
    """(id, anchors, firsts): a document's anchors that other documents have too, and
    the first document of each, packed; one row per document."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = lambda keys: ((mix(keys) >> np.uint64(20)) % np.uint64(parts)).astype(np.int32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for begin, end in slices(texts, 1 << 22):
                own = [np.unique(anchors(plain_words(t))) for t in texts[begin:end]]
                found = np.concatenate(own)
                owner = np.repeat(ids[begin:end], [len(a) for a in own])
                rows = _dealt(place(found), parts, anchors=found, ids=owner)
                kinds = (pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows.values(), kinds)], names=list(rows))

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        found, owner = _unpacked(rows, anchors=np.uint64, ids=np.int64)
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        begins = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        lengths = np.diff([*begins, len(found)])
        first, last = (np.repeat(owner[at], lengths) for at in (begins, begins + lengths - 1))
        shared = first != last
        owner = owner[shared]
        back = _dealt(place(owner.view(np.uint64)), parts, ids=owner, anchors=found[shared], firsts=first[shared])
        return pd.DataFrame(back)

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        owner, found, first = _unpacked(rows, ids=np.int64, anchors=np.uint64, firsts=np.int64)
        order = np.lexsort((found, owner))
        ids, cuts = np.unique(owner[order], return_index=True)
        split = np.split(order, cuts[1:])
        return pd.DataFrame(
            {"id": ids, "anchors": [found[p].tobytes() for p in split], "firsts": [first[p].tobytes() for p in split]}
        )

    dealt = documents.mapInArrow(deal, "part int, anchors binary, ids binary")
    matched = dealt.groupBy("part").applyInPandas(match, "part int, ids binary, anchors binary, firsts binary")
    return matched.groupBy("part").applyInPandas(gather, "id bigint, anchors binary, firsts binary")


def _candidates(documents: DataFrame, shared: DataFrame) -> DataFrame:
    """(first, id, start, words): the passages around shared anchors, for the group of each anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, known, firsts in zip(*(batch[c].to_pylist() for c in ("id", "text", "anchors", "firsts"))):
                known, firsts = np.frombuffer(known, np.uint64), np.frombuffer(firsts, np.int64)
                words = plain_words(text)
                own = anchors(words)
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                windows = np.flatnonzero(known[at] == own)
                group = firsts[at[windows]]
                for first in np.unique(group):
                    starts = windows[group == first]
                    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
                    for run in np.split(starts, breaks):
                        passage = words[run[0] : run[-1] + WINDOW]
                        rows.append((int(first), doc_id, int(run[0]), b" ".join(passage)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["first", "id", "start", "words"])

    return documents.join(shared, "id").mapInArrow(cut, "first bigint, id bigint, start bigint, words binary")


def _windows(ids: list[int], passages: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """The passage, start and document of every window; an order that puts equal windows
    together, smallest document first; and where each distinct window begins in it."""
    hashes = [ngram_hashes(cached_hashes(p), WINDOW) for p in passages]
    window = np.concatenate(hashes)
    passage = np.repeat(np.arange(len(passages)), [len(h) for h in hashes])
    start = np.concatenate([np.arange(len(h)) for h in hashes])
    owner = np.array(ids, np.int64)[passage]
    order = np.lexsort((owner, window))
    begins = np.flatnonzero(np.diff(window[order], prepend=window[order[0]] + np.uint64(1)))
    return passage, start, owner, order, begins


def _blocks(candidates: DataFrame) -> DataFrame:
    """The candidates with their `block` in the group, and in each block the first
    occurrences that its windows have in other blocks."""
    size = F.sum(F.length("words"))
    large = candidates.groupBy("first").agg(F.ceil(size / BLOCK_BYTES).alias("blocks")).where("blocks > 1")
    dealt = candidates.join(F.broadcast(large), "first", "left").withColumn(
        "block", F.coalesce(F.pmod(F.xxhash64("id", "start"), "blocks"), F.lit(0))
    )

    def distinct(block: pd.DataFrame) -> pd.DataFrame:
        passages = [plain_words(w) for w in block["words"]]
        passage, start, owner, order, begins = _windows(block["id"].tolist(), passages)
        at = order[begins]
        texts = [b" ".join(passages[p][s : s + WINDOW]) for p, s in zip(passage[at], start[at])]
        first, number = block["first"].iloc[0], block["block"].iloc[0]
        return pd.DataFrame({"first": first, "block": number, "id": owner[at], "words": texts})

    split = dealt.where("blocks is not null").groupBy("first", "block")
    windows = split.applyInPandas(distinct, "first bigint, block bigint, id bigint, words binary")
    earliest = F.min("id").over(Window.partitionBy("words"))
    elsewhere = windows.withColumn("earliest", earliest).where("earliest < id")
    copies = elsewhere.select("first", F.col("earliest").alias("id"), F.lit(0).alias("start"), "words", "block")
    return dealt.select("first", "id", "start", "words", "block").union(copies)


def _coded(letters: list[int]) -> str:
    return np.array(letters, "<u4").tobytes().decode("utf-32-le", "surrogatepass")


def locate(ids: list[int], passages: list[list[bytes]]) -> list[np.ndarray]:
    """For each passage, which of its words lie in a window that starts in a passage of a smaller id."""
    covered = [np.zeros(len(p), bool) for p in passages]
    passage, start, owner, order, begins = _windows(ids, passages)
    ends = np.append(begins[1:], len(order)) - 1
    recurring = np.sort(order[begins[owner[order[begins]] != owner[order[ends]]]])
    for shard in range(0, len(recurring), AUTOMATON_WINDOWS):
        # Each word becomes one character, so that automata match whole words.
        letters: dict[bytes, int] = {}
        automaton = ahocorasick.Automaton()
        windows = recurring[shard : shard + AUTOMATON_WINDOWS]
        for at in np.split(windows, np.flatnonzero(np.diff(passage[windows])) + 1):
            words, begin = passages[passage[at[0]]], start[at[0]]
            end = start[at[-1]] + WINDOW
            used = np.zeros(end - begin, bool)
            for i in range(WINDOW):
                used[start[at] - begin + i] = True
            text = _coded([letters.setdefault(w, len(letters) + 1) if u else 0 for w, u in zip(words[begin:end], used)])
            for i in (start[at] - begin).tolist():
                automaton.add_word(text[i : i + WINDOW], int(owner[at[0]]))
        automaton.make_automaton()
        for doc_id, words, hit in zip(ids, passages, covered):
            for end, first in automaton.iter(_coded(list(map(letters.get, words, repeat(0))))):
                if first < doc_id:
                    hit[end - WINDOW + 1 : end + 1] = True
    return covered


def repeated_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, positions): for documents with repeated passages, the positions of the words to remove,
    packed as 32-bit integers, possibly more than once."""
    named = documents.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), utf8(text_col).alias("text")
    )

    def match(group: pd.DataFrame) -> pd.DataFrame:
        covered = locate(group["id"].tolist(), [plain_words(w) for w in group["words"]])
        found = [(np.flatnonzero(c) + s).astype("<i4").tobytes() for c, s in zip(covered, group["start"])]
        return pd.DataFrame({"id": group["id"], "positions": found})[[bool(f) for f in found]]

    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "passages")
    _candidates(named, _shared_anchors(named)).write.parquet(folder)
    blocks = _blocks(spark.read.parquet(folder)).groupBy("first", "block")
    found = blocks.applyInPandas(match, "id bigint, positions binary")
    return found.groupBy("id").agg(F.collect_list("positions").alias("positions"))


def remove_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", added: str = "removed"
) -> DataFrame:
    """All rows and columns; the text without its repeated words, joined by single
    spaces if any were removed, and the numbers of words before and removed as the
    struct `added`."""
    repeats = repeated_words(documents, id_col, text_col).toDF("__id", "__positions")
    key = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID))
    joined = documents.join(repeats, key == F.col("__id"), "left").select(*documents.columns, "__positions")
    at = documents.columns.index(text_col)
    counts = pa.struct([("words", pa.int64()), ("removed", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, numbers = [], []
            for text, positions in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                words = plain_words((text or "").encode())
                keep = np.ones(len(words), bool)
                if positions:
                    gone = np.frombuffer(b"".join(positions), "<i4")
                    keep[gone[gone < len(words)]] = False
                    text = b" ".join([w for w, k in zip(words, keep) if k]).decode()
                texts.append(text)
                numbers.append({"words": len(words), "removed": len(words) - int(keep.sum())})
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            names = [*batch.schema.names[:-1], added]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, counts)], names=names)

    shape = documents.select("*", F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("removed")).alias(added)).schema
    return joined.mapInArrow(cut, shape)

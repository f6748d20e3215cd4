"""How text filters interact: what each one removes, in every order they could run in.

1. Each text is read once. It gives the filters that it fails and a digest.
2. Every part (say, a source) keeps one sorted list of document ids for each
   filter that they fail. The lists are cut into ranges of ids, so a part of any
   size is spread over many tasks and no list grows with the corpus.
3. Copies of earlier texts are the ids that are no text's first: a difference of
   two lists.
4. In each range the lists are merged into the union of every set of filters. A
   merge looks the shorter list's ids up in the longer one and skips all between.
   The sizes of the unions, summed over the ranges, tell for any order of the
   filters what a step removes.

Defined cases: a null text is empty; a null part is the empty string; a null id
counts as the smallest; rows that share an id count as one document, which fails
what any of them fails; an empty table gives no rows. Other columns are not read,
whatever their names.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.words import map_texts
from martwright.session import new_run_dir

#: Ids in one range of a posting list: 2 to the power of this.
RANGE_BITS = 18
NO_ID = -(2**63)
LISTS = ("everyone", "firsts", "good", "toxic")


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids in either of two sorted lists, sorted."""
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    at = np.searchsorted(long, short)
    new = np.append(long, NO_ID)[at] != short if len(long) else np.ones(len(short), bool)
    new |= at == len(long)
    return np.insert(long, at[new], short[new])


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each id of `b`, whether the sorted list `a` has it."""
    at = np.searchsorted(a, b)
    return (at < len(a)) & (np.append(a, NO_ID)[at] == b)


def union_sizes(failing: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """(set of filters as bits, ids in the union of their lists, of these in each of the `marked` lists)."""
    unions = [np.empty(0, np.int64)]
    for bits in range(1, 1 << len(failing)):
        last = bits.bit_length() - 1
        unions.append(union(unions[bits ^ (1 << last)], failing[last]))
    for bits, ids in enumerate(unions):
        yield bits, len(ids), *[int(common(ids, m).sum()) for m in marked]


def posting_lists(
    documents: DataFrame,
    labels: DataFrame,
    failed: Callable[[bytes], int],
    filters: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """One row per part and range of ids, with the ids failing each filter (`fail0`, ...) and those of `LISTS`.

    `failed` gives the filters that a text fails, as bits. `labels` has the columns
    `doc_id`, `quality` and `toxic`; only rows with quality 1 or toxic 1 matter.
    """
    named = documents.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.col(text_col).alias("text"),
    )
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "filters")
    read = map_texts(named, ["id", "part"], "text", lambda t: [(failed(t), sha256(t).digest())], "fails int, digest binary")
    read.write.parquet(folder)
    read = spark.read.parquet(folder)

    everyone, firsts, good, toxic = (1 << (filters + i) for i in range(len(LISTS)))
    first = read.groupBy("digest").agg(F.min(F.struct("id", "part")).alias("first")).select("first.*", F.lit(firsts).alias("lists"))
    marks = F.when(F.col("quality") == 1, good).otherwise(0) + F.when(F.col("toxic") == 1, toxic).otherwise(0)
    marked = labels.select(F.col("doc_id").alias("id"), marks.alias("lists")).where("lists > 0")
    marked = read.select("id", "part").join(marked, "id")
    members = read.select("id", "part", F.col("fails") + everyone).union(first).union(marked.select("id", "part", "lists"))
    names = [f"fail{i}" for i in range(filters)] + list(LISTS)
    own = lambda i: F.when(F.col("fails").bitwiseAND(1 << i) != 0, F.col("id"))
    return (
        members.toDF("id", "part", "fails")
        .groupBy("part", F.shiftright("id", RANGE_BITS).alias("range"))
        .agg(*[F.collect_list(own(i)).alias(name) for i, name in enumerate(names)])
    )


def interaction_sizes(lists: DataFrame, filters: int) -> DataFrame:
    """(part, filters, failing, good, toxic): documents of a part that fail any of a set of filters.

    The set is given as bits; copies of earlier texts fail one more filter, the last.
    A further row per part, beyond all sets, counts all its documents.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                part, _, *columns = (column[i] for column in batch.columns)
                *failing, everyone, firsts, good, toxic = (np.unique(c.values.to_numpy(zero_copy_only=False)) for c in columns)
                failing.append(everyone[~common(firsts, everyone)])
                sizes = [*union_sizes(failing, [good, toxic]), (1 << len(failing), len(everyone), len(good), len(toxic))]
                rows += [(part.as_py(), *size) for size in sizes]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["part", "filters", "failing", "good", "toxic"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    sizes = lists.mapInArrow(merge, "part string, filters int, failing bigint, good bigint, toxic bigint")
    return sizes.groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("failing", "good", "toxic")])


def order_report(sizes: DataFrame, letters: str) -> DataFrame:
    """What each step removes, for every part and every order of the filters named by `letters`."""
    every = (1 << len(letters)) - 1
    steps = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << letters.index(letter)
            sets = {"before": before, "after": before | own, "own": own, "others": every ^ own}
            steps.append({"filter_order": "".join(order), "step": step, "letter": letter, **sets})
            before |= own
    fields = "filter_order string, step int, letter string, before int, after int, own int, others int"
    listed = F.from_json(F.lit(json.dumps(steps)), T.ArrayType(T.StructType.fromDDL(fields)))
    by_set = F.map_from_entries(F.collect_list(F.struct("filters", F.struct("failing", "good", "toxic"))))
    rows = sizes.groupBy("part").agg(by_set.alias("size")).select("part", "size", F.inline(listed))
    of = lambda name, figure="failing": F.col("size")[F.col(name)][figure]
    removed = of("after") - of("before")
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("size")[every + 1]["failing"] - of("after")).alias("kept"),
        removed.alias("removed"),
        (of("own") - removed).alias("redundant"),
        (F.col("size")[every]["failing"] - of("others")).alias("unique_fails"),
        (of("after", "good") - of("before", "good")).alias("good_lost"),
        (of("after", "toxic") - of("before", "toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "letter")).alias("shapley"),
    )

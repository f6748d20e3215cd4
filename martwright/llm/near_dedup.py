"""Near-duplicate detection with bottom-k sketches and exact Jaccard similarity.

A document's set holds its distinct shingles of five words. One hash function
orders all shingles; a set's sketch is its k smallest hashes.

1. Documents with equal sets form a class, represented by its smallest id, so
   exact copies are never compared with each other.
2. Inverted lists over the sketch values of the representatives show which of
   them overlap. Two sets of the sought similarity share a certain number of
   retained values at least, so each set only needs to be listed under its
   rarest ones: a passage that thousands of documents quote lists none of them
   unless it makes up most of a document.
3. The lists' members meet in groups, one for each list's most typical member;
   the lists of one family of copies have few such members between them. A
   large group is cut into blocks, and every pair of blocks is a task.
4. In a task, the sketches' overlap estimates the similarity of all pairs and
   filters them; exact Jaccard similarity of the full sets decides. A task
   returns a spanning forest of its links, never all pairs.
5. Connected components of the links give the groups of near duplicates.

The filters allow for five standard deviations of the sketch, so a pair just at
the threshold is missed less than once in a million.

Defined cases: a text of one to four words is a single shingle; null, empty and
blank texts have no shingles and are linked with nothing; ids are bigint and
expected to be unique, and rows that share an id share a component; a row
without an id is its own group with a null component, and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import cached_hashes, lower_words, map_texts, ngram_hashes
from martwright.operators.graph import connected_components
from martwright.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SKETCH = 64
#: Documents in a block of a large group.
BLOCK = 512


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    words = cached_hashes(lower_words(text))
    return np.unique(ngram_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def shared_at_least(size: np.ndarray, threshold: float) -> np.ndarray:
    """Retained values that two sketches of `size` share if their sets are similar enough."""
    spread = 5 * np.sqrt(threshold * (1 - threshold) * size)
    return np.maximum(1, np.floor(threshold * size - spread)).astype(int)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    keep = count[value] > 1
    owner, value = owner[keep], common[value[keep]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    step = 4096
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, step):
        begin, end = np.searchsorted(value, [first, first + step])
        part = np.zeros((len(sets), step), np.float32)
        part[owner[begin:end], value[begin:end] - first] = 1
        total += part @ part.T
    return total


def links(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose Jaccard similarity reaches the threshold."""
    retained = np.array([min(SKETCH, len(s)) for s in sets])
    near = _overlaps([s[:SKETCH] for s in sets]) >= shared_at_least(np.minimum.outer(retained, retained), threshold)
    np.fill_diagonal(near, False)
    some = np.flatnonzero(near.any(1))
    if not len(some):
        return []
    both = _overlaps([sets[i] for i in some])
    size = np.array([len(sets[i]) for i in some], float)
    union = size[:, None] + size[None, :] - both
    linked = (100 * both >= 100 * threshold * union) & near[np.ix_(some, some)]
    forest, reached = [], np.zeros(len(some), bool)
    for root in range(len(some)):
        front = [] if reached[root] else [root]
        reached[root] = True
        while front:
            at = front.pop()
            new = np.flatnonzero(linked[at] & ~reached)
            reached[new] = True
            front.extend(new)
            forest += [(int(ids[some[at]]), int(ids[some[i]])) for i in new]
    return forest


def _members(classes: DataFrame, threshold: float) -> DataFrame:
    """(hub, id): the groups in which representatives have to be compared."""
    postings = classes.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    spread = 5 * F.sqrt(F.lit(threshold * (1 - threshold)) * F.col("size"))
    needed = F.greatest(F.lit(1), F.floor(threshold * F.col("size") - spread))
    ranked = (
        postings.join(lists, "value")
        .groupBy("id", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("shared"), F.sum("n").alias("typical"))
    )
    # Values that no other set holds are the rarest and come first.
    own = F.col("size") - F.size("shared")
    listed = (
        ranked.withColumn("room", (F.col("size") - needed + 1 - own).cast("int"))
        .where("room > 0")
        .select("id", "typical", F.explode(F.expr("slice(shared, 1, room)")).alias("at"))
        .select("id", "typical", F.col("at.value").alias("value"))
        .checkpoint()
    )
    hubs = (
        listed.groupBy("value")
        .agg(F.max(F.struct("typical", F.negate("id").alias("id"))).alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
        .select("value", F.negate("hub.id").alias("hub"))
        .checkpoint()
    )
    return listed.join(hubs, "value").select("hub", "id").distinct()


def _compare(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(src, dst): links between the members of each group."""
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).checkpoint()
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (
        members.join(sizes, "hub")
        .withColumn("block", block)
        .select("id", "hub", "block", F.explode(others).alias("other"))
        .select("id", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = links(group["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]], threshold)
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return dealt.join(sets, "id").groupBy("hub", "low", "high").applyInPandas(compare, "src bigint, dst bigint")


def near_duplicates(
    documents: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, n_shingles, the smallest id of its group
    (component_id) and whether it is the one to keep (kept)."""
    ensure_checkpoint_dir(documents.sparkSession)
    named = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def sketch(text: bytes) -> list[tuple]:
        found = shingles(text)
        return [(len(found), xxhash.xxh3_128_digest(found.tobytes()), found[:SKETCH].view(np.int64))]

    sketched = map_texts(named, ["id"], "text", sketch, "n bigint, content binary, sketch array<bigint>").checkpoint()
    same = sketched.where("n > 0").groupBy("content").agg(F.min("id").alias("class")).checkpoint()
    classed = sketched.drop("sketch").join(same, "content", "left").select(
        "id", "n", F.coalesce(F.when(F.col("n") > 0, F.col("class")), F.col("id")).alias("class")
    )
    own = same.withColumnRenamed("class", "id").where("id is not null")
    representatives = sketched.join(own, ["content", "id"], "left_semi")

    members = _members(representatives, threshold).checkpoint()
    wanted = members.select("id").distinct()
    texts = named.join(wanted, "id", "left_semi")
    sets = map_texts(texts, ["id"], "text", lambda t: [(shingles(t).tobytes(),)], "shingles binary")
    groups = connected_components(_compare(members, sets, threshold)).checkpoint()
    component = F.coalesce("component", "class")
    return classed.join(groups, F.col("class") == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def keep_one(
    documents: DataFrame, threshold: float = 0.75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id, with all their columns."""
    dropped = near_duplicates(documents, threshold, id_col, text_col).where(~F.col("kept")).select(id_col)
    return documents.join(dropped, id_col, "left_anti").select(*documents.columns)

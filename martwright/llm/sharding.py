"""Sharding by a k-d tree over document metadata.

A node of the tree covers a box of the metadata space and a number of shards.
It is split along its widest dimension at the weighted median (or, for an odd
number of shards, at the matching share), until every leaf is one shard of the
target size. Only splits, at most one per shard, reach the driver; the weights
are summed by Spark.

A dimension's values, or for strings their ranks, are scaled to [0, 1] and written as the leading bits of an
integer whose remaining bits come from a hash of the row. Rows that share a
value, such as one source that holds a third of the corpus, can therefore be
split like any others. A cut is found by summing weights over equal slices of
the key range and narrowing down to the slice that holds it.

Defined cases: a null text weighs as an empty one; null or empty metadata sort
first; repeated rows are spread like distinct ones; an empty table gives no
rows; texts never leave the table scan, which reduces them to size and checksum.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.numbering import number_within
from martwright.operators.ranking import global_rank
from martwright.session import ensure_checkpoint_dir

#: Bits of a key taken from the value and from the row's hash.
VALUE_BITS, HASH_BITS = 20, 40
#: Slices per narrowing step.
SLICE_BITS = 10
#: A cut is exact enough once its slice holds this share of a shard.
TOLERANCE = 1e-3
#: Distinct strings of a dimension up to which their ranks are broadcast.
BROADCAST_VALUES = 200_000


@dataclass
class Node:
    """A box that `shards` shards divide; `where` selects its rows."""

    first: int
    shards: int
    where: Column


def _numbers(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace each dimension by a number that sorts as it does: strings by their rank among the distinct ones."""
    for d in dimensions:
        if isinstance(rows.schema[d].dataType, T.StringType):
            rows = rows.withColumn(d, F.coalesce(d, F.lit("")))
            ranks = global_rank(rows.select(d).distinct(), [F.col(d)]).select(d, F.col("_rank").alias("__rank")).checkpoint()
            few = ranks.count() <= BROADCAST_VALUES
            rows = rows.join(F.broadcast(ranks) if few else ranks, d).withColumn(d, F.col("__rank")).drop("__rank")
    return rows.withColumns({d: F.coalesce(F.col(d).cast("double"), F.lit(0.0)) for d in dimensions})


@dataclass
class Search:
    """The key range [low, high) that holds a node's cut, `goal` weight after its start."""

    dimension: str
    low: int
    high: int
    goal: float
    done: bool = False

    @property
    def step(self) -> int:
        return 1 << max(0, (self.high - self.low - 1).bit_length() - SLICE_BITS)

    def slice_of(self) -> Column:
        key = F.col(self.dimension)
        inside = (key >= self.low) & (key < self.high)
        return F.when(inside, F.floor((key - self.low) / F.lit(self.step)))

    def narrow(self, slices: list[tuple[int, float]], tolerance: float) -> None:
        """Keep only the slice in which the running weight reaches the goal."""
        step = self.step
        for index, weight in slices:
            if self.goal <= weight or index == slices[-1][0]:
                break
            self.goal -= weight
        self.low += index * step
        self.high = min(self.high, self.low + step)
        self.done = step == 1 or weight <= tolerance
        if self.done and self.goal > weight / 2:
            self.low = self.high


def _keys(points: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace each dimension by its sort key of VALUE_BITS + HASH_BITS bits."""
    ends = points.agg(
        *(f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("lo", F.min), ("hi", F.max)))
    ).first()
    keys = {}
    for i, d in enumerate(dimensions):
        lo, hi = ends[f"lo_{d}"] or 0.0, ends[f"hi_{d}"] or 0.0
        scaled = (F.col(d) - lo) / ((hi - lo) or 1.0) * (2**VALUE_BITS - 1)
        tie = F.shiftrightunsigned(F.xxhash64("__tie", F.lit(i)), 64 - HASH_BITS)
        keys[d] = F.shiftleft(F.floor(scaled).cast("long"), HASH_BITS) + tie
    return points.withColumns(keys)


def _label(nodes: list[Node], value) -> Column:
    """An expression that gives each row the value of the node it lies in."""
    return reduce(lambda rest, n: F.when(n.where, value(n)).otherwise(rest), nodes, F.lit(None))


def _cuts(points: DataFrame, nodes: list[Node], dimensions: list[str], tolerance: float) -> dict[int, tuple]:
    """For each node, by its first shard: the dimension to split and the key to split at."""
    ends = [f(d).alias(k + d) for d in dimensions for k, f in (("<", F.min), (">", F.max))]
    boxes = points.groupBy(_label(nodes, lambda n: n.first).alias("node")).agg(F.sum("weight").alias("weight"), *ends)
    shards = {n.first: n.shards for n in nodes}
    search = {}
    for box in boxes.where("node is not null").collect():
        widest = max(dimensions, key=lambda d: box[">" + d] - box["<" + d])
        goal = float(box["weight"]) * (shards[box["node"]] // 2) / shards[box["node"]]
        search[box["node"]] = Search(widest, box["<" + widest], box[">" + widest] + 1, goal)
    while active := [n for n in nodes if n.first in search and not search[n.first].done]:
        slices = (
            points.select(
                _label(active, lambda n: n.first).alias("node"),
                _label(active, lambda n: search[n.first].slice_of()).alias("slice"),
                "weight",
            )
            .where("node is not null and slice is not null")
            .groupBy("node", "slice")
            .agg(F.sum("weight").alias("weight"))
            .orderBy("node", "slice")
            .collect()
        )
        for node in active:
            own = [(r["slice"], float(r["weight"])) for r in slices if r["node"] == node.first]
            search[node.first].narrow(own, tolerance)
    return {first: (s.dimension, s.low) for first, s in search.items()}


def kd_shards(
    documents: DataFrame,
    weight: Column,
    dimensions: dict[str, Column],
    shards: int | None = None,
    target_weight: float | None = None,
    columns: dict[str, Column] | None = None,
) -> DataFrame:
    """`columns` and the weight of every row with its `shard` and its `slot` in the shard.

    Give the number of shards, or the weight (for instance bytes) that one shard
    should reach. `dimensions` names the metadata to split on.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = columns or {}
    rows = documents.select(
        *(c.alias(name) for name, c in columns.items()),
        weight.alias("__weight"),
        *(c.alias(f"__d{i}") for i, c in enumerate(dimensions.values())),
    )
    names = [f"__d{i}" for i in range(len(dimensions))]
    rows = rows.withColumns({"weight": F.col("__weight"), "__tie": F.monotonically_increasing_id()}).checkpoint()
    points = _keys(_numbers(rows, names), names).checkpoint()
    total = float(points.agg(F.sum("weight")).first()[0] or 0)
    shards = shards or max(1, round(total / target_weight))

    nodes = [Node(0, shards, F.lit(True))]
    while open_nodes := [n for n in nodes if n.shards > 1]:
        cuts = _cuts(points, open_nodes, names, TOLERANCE * total / shards)
        nodes = [n for n in nodes if n.shards == 1]
        for n in open_nodes:
            dimension, key = cuts.get(n.first, (names[0], 0))
            left = n.shards // 2
            nodes += [
                Node(n.first, left, n.where & (F.col(dimension) < key)),
                Node(n.first + left, n.shards - left, n.where & (F.col(dimension) >= key)),
            ]
    placed = points.select(*columns, "weight", _label(nodes, lambda n: F.lit(n.first)).alias("shard"))
    return number_within(placed, ["shard"], "slot")

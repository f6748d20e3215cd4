"""Connected components of a large undirected graph.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) repeatedly re-points every node at the smallest node it
can see. The number of rounds grows with the logarithm of the component size,
so long chains need no more than a few dozen rounds. The loop stops only when
a round changes no edge, which a count and a checksum of the edges show.

Every half-round's edges, and the smallest neighbours they are joined with, are
written as reliable checkpoints under the shared folder. That keeps plans short,
lets a lost executor resume from the last half-round, and gives each join two
freshly shuffled sides, so adaptive execution can split the edges of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select(F.col("x").alias("n"), F.col("y").alias("v")).unionByName(
        edges.select(F.col("y").alias("n"), F.col("x").alias("v"))
    )
    mins = sym.groupBy("n").agg(F.least(F.min("v"), F.col("n")).alias("m")).checkpoint()
    return (
        sym.where(F.col("v") > F.col("n"))
        .join(mins, "n")
        .select(F.col("v").alias("x"), F.col("m").alias("y"))
        .distinct()
        .checkpoint()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges point from the larger node x to the smaller node y.
    mins = edges.groupBy("x").agg(F.min("y").alias("m")).checkpoint()
    moved = edges.join(mins, "x").where(F.col("y") > F.col("m"))
    return (
        moved.select(F.col("y").alias("x"), F.col("m").alias("y"))
        .unionByName(mins.select("x", F.col("m").alias("y")))
        .distinct()
        .checkpoint()
    )


def _state(edges: DataFrame) -> tuple:
    """A count and checksum that change whenever the set of edges does."""
    digest = F.xxhash64("x", "y")
    return tuple(edges.agg(F.count("*"), F.bit_xor(digest), F.sum(F.shiftright(digest, 24))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of `edges`; component is the smallest
    node id in the node's connected component. Node ids are bigint."""
    ensure_checkpoint_dir(edges.sparkSession)
    stored = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct().checkpoint()
    nodes = stored.select(F.col("a").alias("node")).unionByName(stored.select(F.col("b").alias("node"))).distinct()
    current = stored.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")
    )
    before = None
    while (state := _state(current)) != before:
        before = state
        current = _small_star(_large_star(current))
    return nodes.join(current, nodes["node"] == current["x"], "left").select(
        "node", F.coalesce(F.col("y"), F.col("node")).alias("component")
    )

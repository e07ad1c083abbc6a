"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.storage import stored


#: So many links are few enough for one task.
LAST_LINKS = 10_000


class UnionFind:
    """Disjoint sets of integers; the root of a set is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        root = x
        while (up := self.parent.setdefault(root, root)) != root:
            root = up
        while x != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one from each node to the root of its set."""
    for batch in batches:
        yield from _one_star([batch], ("a", "b"))


def _one_star(batches: Iterable[pa.RecordBatch], names: tuple[str, str] = ("label", "into")) -> Iterator[pa.RecordBatch]:
    """The same over all links of a task together."""
    sets = UnionFind()
    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            sets.union(a, b)
    pairs = [(x, root) for x in list(sets.parent) if (root := sets.find(x)) != x]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=names)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns a and b); the component is the
    smallest node that can be reached.

    Each batch of links is first reduced by union-find. Then rounds follow: every node joins its
    neighbour of lowest random rank, or stays if it is that itself, and the links between the
    joined nodes are the next round's graph. It loses a constant share of its nodes a round, so a
    long chain takes few rounds too. The last LAST_LINKS links are settled by one union-find in one
    task. Nothing passes through the driver.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
                   .mapInArrow(_stars, "a long, b long"), "links")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while edges.count() > LAST_LINKS:
        turn += 1

        def rank(column: str, turn: int = turn) -> Column:
            return F.xxhash64(F.lit(turn), F.col(column))

        both = edges.union(edges.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("node"))).alias("best"))
        joins = stored(best.where(F.col("best.rank") < rank("a"))
                       .select(F.col("a").alias("label"), F.col("best.node").alias("into")), "joins")
        labels = stored(_joined(labels, "label", joins), "labels")
        edges = _joined(_joined(edges, "a", joins), "b", joins).where("a <> b")
        edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    rest = edges.coalesce(1).mapInArrow(_one_star, "label long, into long")
    labels = stored(_joined(labels, "label", rest), "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def _joined(df: DataFrame, column: str, joins: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` by those that they have joined."""
    found = df.join(joins.withColumnRenamed("label", column), column, "left")
    return found.withColumn(column, F.coalesce("into", column)).select(*df.columns)

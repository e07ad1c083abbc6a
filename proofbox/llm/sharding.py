"""Placement of rows in shards by a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hash values, and a row belongs to the first node
clockwise of its key's hash. A shard that has reached its bound takes no more: the rows beyond it
continue clockwise to the next shard with room. With the bounds used here, which add up to the
number of rows, counts differ by one at most, and rows change shards only where bounds shift.

The ring is cut into cells. Rows are counted by cell, a table whose size depends on neither the
rows nor the keys, and walking that table clockwise settles how many rows of each cell go where.
Each row then only needs its place within its cell.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofbox.llm.storage import stored

#: Equal parts of the ring; virtual nodes stand at their borders.
CELLS = 1 << 11
NODES_PER_SHARD = 64
#: Rows of one cell are numbered in so many groups, so that a repeated key does not fill one task.
GROUPS = 8


def ring(n_shards: int) -> list[tuple[int, int]]:
    """The virtual nodes as (cell, shard), clockwise. A shard's nodes do not depend on how many
    shards there are; where two fall on one cell, the lower shard comes first."""
    return sorted((zlib.crc32(f"shard {shard} node {node}".encode()) % CELLS, shard)
                  for shard in range(n_shards) for node in range(NODES_PER_SHARD))


def place_cells(counts: dict[tuple[int, int], int], n_shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Walk clockwise through the (cell, group) counts. Gives runs of rows that go to one shard:
    cell, group, first and last place (exclusive), shard, and the slot of the run's first row."""
    total = sum(counts.values())
    bound = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    load, nodes = [0] * n_shards, ring(n_shards)
    cells = [cell for cell, _ in nodes]
    out = []
    for (cell, group), count in sorted(counts.items()):
        at, place = bisect_left(cells, cell), 0
        while place < count:
            shard = nodes[at % len(nodes)][1]
            taken = min(count - place, bound[shard] - load[shard])
            if taken:
                out.append((cell, group, place, place + taken, shard, load[shard]))
                load[shard] += taken
                place += taken
            at += 1
    return out


def assign_shards(df: DataFrame, key: str = "doc_id", n_shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 within the shard) to ``df``.

    Rows with a null key have a place on the ring like others, and rows that repeat a key may be
    parted where a shard fills up. Columns already named shard or slot are replaced. The rows are
    written once and read back, so pass only the columns that are needed.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = stored(df.select(
        *(F.col(f"`{c}`") for c in kept),
        F.pmod(F.xxhash64(F.lit("ring"), F.col(f"`{key}`")), F.lit(CELLS)).cast("int").alias("__cell"),
        F.pmod(F.monotonically_increasing_id(), F.lit(GROUPS)).cast("int").alias("__group")), "ring-cells")
    counts = {(r["__cell"], r["__group"]): r["count"] for r in rows.groupBy("__cell", "__group").count().collect()}
    runs = place_cells(counts, n_shards)
    values = ",".join(map(str, runs)) or "(0,0,0,0,0,0)"
    plan = df.sparkSession.sql(f"select * from values {values} as t(cell, grp, place, until, shard, slot)")
    plan = plan.groupBy("cell", "grp").agg(F.sort_array(F.collect_list(F.struct("until", "place", "shard", "slot"))).alias("runs"))
    order = Window.partitionBy("__cell", "__group").orderBy(F.xxhash64(F.lit("order"), F.col(f"`{key}`")), F.col(f"`{key}`"))
    placed = (rows.withColumn("__place", F.row_number().over(order) - 1)
              .join(F.broadcast(plan), (F.col("__cell") == F.col("cell")) & (F.col("__group") == F.col("grp")))
              .withColumn("__run", F.element_at(F.filter("runs", lambda r: r["until"] > F.col("__place")), 1)))
    return placed.select(*(F.col(f"`{c}`") for c in kept), F.col("__run.shard").cast("int").alias("shard"),
                         (F.col("__run.slot") + F.col("__place") - F.col("__run.place")).cast("long").alias("slot"))

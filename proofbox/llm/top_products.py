"""The vectors of highest inner product with each query, from an impact-ordered index.

The index holds blocks of vectors. A posting segment lists the vectors of a block that have about
the same value, the impact, in one component. Segments are processed by descending impact, whatever
their component; each adds one amount to the scores of all its vectors, for a batch of queries at
once.

What the values not yet processed can add to a score is at most their length times the length of the
query. From time to time the best vectors so far are scored exactly, which tells the score that a
vector must reach. Processing stops only when the bounds prove nearly all vectors to stay below it.
Those that could reach it are scored exactly, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.llm.storage import stored
from proofbox.llm.vectors import whole_vectors

#: Components of a block of the index and of a batch of queries.
INDEX_CELLS, QUERY_CELLS = 4096 * 64, 512 * 64
#: Vectors are filled up with zeros to a multiple of this length.
WIDTH = 64
#: Impacts are quantised to so many steps to either side of zero.
STEPS = 64
#: Bounds are looked at when the squares of the values left have fallen to these shares.
CHECKS = (1 / 64, 1 / 256, 0)
#: Processing stops when so small a share of the vectors could still be among the best.
FEW = 1 / 16
#: Pairs scored exactly at once.
PAIRS = 1 << 15
#: Leading vectors scored exactly at a check, for each one asked for.
LEADERS = 4
#: Scores are summed in single precision. This share of the product of two lengths, for each
#: component, covers its rounding errors.
SLACK = 2.0 ** -22

SEGMENTS = ("postings", "starts", "components", "impacts")


class Segments(NamedTuple):
    """The vectors of all posting segments, by descending impact; and for each segment where its
    vectors begin (with the end of the last one), its component and its impact."""

    postings: np.ndarray
    starts: np.ndarray
    components: np.ndarray
    impacts: np.ndarray


def quantised(x: np.ndarray) -> np.ndarray:
    step = max(1, -(-int(np.abs(x).max(initial=0)) // STEPS))
    return (x + step // 2) // step * step


def posting_segments(x: np.ndarray) -> Segments:
    impact = quantised(x)
    vector, component = np.nonzero(impact)
    value = impact[vector, component]
    order = np.lexsort((vector, value, component, -np.abs(value)))
    vector, component, value = vector[order], component[order], value[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(component) != 0) | (np.diff(value) != 0)][:len(vector)])
    return Segments(vector, np.r_[starts, len(vector)], component[starts], value[starts])


def exact_scores(x: np.ndarray, q: np.ndarray, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The inner product for each pair of a row of ``x`` and a row of ``q``."""
    out = np.zeros(len(rows), np.int64)
    for at in range(0, len(rows), PAIRS):
        some = slice(at, at + PAIRS)
        out[some] = np.einsum("ij,ij->i", x[rows[some]], q[queries[some]])
    return out


def best_of_block(q: np.ndarray, query_ids: np.ndarray, x: np.ndarray, vec_ids: np.ndarray, segments: Segments,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of the ``k`` best rows of ``x`` for each row of ``q``."""
    width = min(x.shape[1], q.shape[1])  # beyond it one side has only zeros
    x, q = x[:, :width], q[:, :width]
    by_component = np.ascontiguousarray(q.T, np.float32)
    query_length, length = (np.sqrt((a.astype(np.float64) ** 2).sum(1)).astype(np.float32) for a in (q, x))
    impact = quantised(x)
    # Squares left after each segment, and the segments after which all of one impact are done.
    size = np.abs(segments.impacts)
    spent = np.cumsum(size.astype(np.float64) ** 2 * np.diff(segments.starts))
    ends = np.flatnonzero(np.r_[np.diff(size) != 0, True][:len(size)]) + 1
    left = 1 - spent[ends - 1] / spent[-1] if len(spent) else ends
    scores, done = np.zeros((len(x), len(q)), np.float32), 0
    for share in CHECKS:
        until = int(ends[np.flatnonzero(left <= share + 1e-9)[0]]) if len(ends) else 0
        for s in range(done, until):
            if segments.components[s] < width:
                scores[segments.postings[segments.starts[s]:segments.starts[s + 1]]] += np.float32(segments.impacts[s]) * by_component[segments.components[s]]
        done = until
        lowest = size[done - 1] if done else 1
        rest = (np.sqrt((np.where(np.abs(impact) >= lowest, x - impact, x).astype(np.float64) ** 2).sum(1)) + SLACK * width * length).astype(np.float32)
        reach = scores + rest[:, None] * query_length
        possible = reach >= _to_reach(q, query_ids, x, vec_ids, scores, k)
        if np.count_nonzero(possible) <= FEW * possible.size:
            break
    row, query = np.nonzero(possible & (vec_ids[:, None] != query_ids))
    score = exact_scores(x, q, row, query)
    order = np.lexsort((vec_ids[row], -score, query))
    row, query, score = row[order], query[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query_ids[query[place < k]], vec_ids[row[place < k]], score[place < k]


def _to_reach(q: np.ndarray, query_ids: np.ndarray, x: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """For each query an exact score that ``k`` other vectors reach: the vectors are parted into some
    more than ``k`` groups, and the leader of each group is scored."""
    groups = min(len(x), LEADERS * (k + 1))
    if groups <= k:
        return np.full(len(q), -np.inf)
    size = len(x) // groups
    leaders = scores[:groups * size].reshape(groups, size, len(q)).argmax(1) + np.arange(groups)[:, None] * size
    queries = np.broadcast_to(np.arange(len(q)), leaders.shape)
    exact = exact_scores(x, q, leaders.ravel(), queries.ravel()).reshape(leaders.shape).astype(np.float64)
    exact[vec_ids[leaders] == query_ids] = -np.inf
    return np.sort(exact, axis=0)[-k]


def _blocks(vectors: DataFrame, cells: int) -> DataFrame:
    """(width, part, ids, vectors): vectors of one width, about ``cells`` components together."""
    width = (F.greatest(F.ceil(F.size("vector") / WIDTH), F.lit(1)) * WIDTH).cast("int")
    rows = vectors.withColumn("width", width).withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0), F.col("width") - F.size("vector"))))
    parts = rows.groupBy("width").agg(F.ceil(F.count("*") * F.col("width") / cells).alias("parts"))
    return (rows.join(parts, "width").groupBy("width", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("members"))
            .select("width", "part", F.col("members.vec_id").alias("ids"), F.flatten("members.vector").alias("vectors")))


def _array(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    return batch.column(column)[row].values.to_numpy()


def impact_index(vectors: DataFrame) -> DataFrame:
    """Every block of the vectors with its posting segments."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = _array(batch, "vectors", i).reshape(-1, batch.column("width")[i].as_py())
                lists = [pa.array([a], pa.list_(pa.int32())) for a in posting_segments(x)]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, *lists], names=[*batch.schema.names, *SEGMENTS])

    columns = ", ".join(f"{name} array<int>" for name in SEGMENTS)
    return stored(_blocks(vectors, INDEX_CELLS).mapInArrow(
        run, f"width int, part int, ids array<long>, vectors array<int>, {columns}"), "impact-index")


def top_products(df: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products with each query vector.

    Queries are the vectors whose row fulfils ``is_query``, a condition on vec_id. All vectors but
    those with the query's own id are searched; a query gets fewer than ``k`` rows only where there
    are fewer. Vectors are taken as ``whole_vectors`` gives them; of two with different lengths, the
    shorter one counts as filled up with zeros. Ties go to the smaller vec_id. Rows without an id
    take no part. Rows that repeat one are all found; as a query, only the lowest of their vectors counts.
    """
    vectors = stored(whole_vectors(df, vec_id, vector).where("vec_id is not null"), "whole-vectors")
    index = impact_index(vectors)
    parts = index.agg(F.max("part")).first()[0] or 0
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    batches = _blocks(queries, QUERY_CELLS).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts))).alias("part"), F.col("width").alias("query_width"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def run(pairs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pairs:
            for i in range(batch.num_rows):
                found = best_of_block(
                    _array(batch, "queries", i).reshape(-1, batch.column("query_width")[i].as_py()).astype(np.int64),
                    _array(batch, "query_ids", i),
                    _array(batch, "vectors", i).reshape(-1, batch.column("width")[i].as_py()).astype(np.int64),
                    _array(batch, "ids", i), Segments(*(_array(batch, name, i) for name in SEGMENTS)), k)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in found], names=["query_id", "vec_id", "score"])

    found = index.join(batches, "part").drop("part").mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

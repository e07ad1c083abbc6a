"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are packed block by block: each task takes its rows in blocks of ``BLOCK`` pieces, sorts
a block by length and packs it on its own. A block holds thousands of sequences, so the sequences
left part-filled at its end cost little, and no shuffle is needed however large the corpus is.

All permitted lengths are weighed together. A piece goes into the open bin that it fills best. If
it fits none, the bin length is opened that costs least for each token which it can still receive
from the block. At the end every bin shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 17
LENGTHS = (512, 1024, 2048, 4096, 8192)

PIECE_SCHEMA = ("doc_id long, piece int, first_token long, n_tokens int, sequence_id long, "
                "sequence_start int, sequence_length int")


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: its tokens, attention among them, and a fixed
    share for each sequence."""
    return length * (1 + length / 65_536) + 16


def pack_block(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
               cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin number and start within the bin of every piece, and the length of every bin.

    Every size must be from 1 to the longest permitted length. Equal sizes keep their order.
    """
    lengths = sorted(lengths)
    costs = [cost(x) for x in lengths]
    order = np.argsort(-np.asarray(sizes, np.int64), kind="stable")
    bins, starts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open bins by free tokens
    free = 0  # bit k: some bin has k free tokens
    opened: list[int] = []
    left = int(np.sum(sizes))
    for i in order.tolist():
        size = int(sizes[i])
        fits = free >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            at = room[space].pop()
            if not room[space]:
                free &= ~(1 << space)
        else:
            _, space = min((c / min(x, left), x) for x, c in zip(lengths, costs) if x >= size)
            at = len(opened)
            opened.append(space)
        bins[i], starts[i] = at, opened[at] - space
        if space > size:
            room[space - size].append(at)
            free |= 1 << (space - size)
        left -= size
    used = np.zeros(len(opened), np.int64)
    np.add.at(used, bins, np.asarray(sizes, np.int64))
    return bins, starts, np.asarray(lengths)[np.searchsorted(lengths, used)]


def pack(df: DataFrame, doc_id: str = "doc_id", n_tokens: str = "n_tokens",
         lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place all tokens of all documents in sequences of the permitted ``lengths``.

    Returns a row for each piece of a document: its number and first token in the document, its
    tokens, and the id, start and length of its sequence. Documents longer than the longest
    sequence are cut into full sequences and a rest. A document without tokens (null or 0) takes no
    space: it has one piece of no tokens whose sequence columns are null. Rows with a null or
    repeated id are packed like others. An empty table gives an empty result.
    """
    longest = max(lengths)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 33
        for ids, sizes in _blocks(batches):
            pieces = np.maximum(1, -(-sizes // longest))
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = piece * longest
            size = np.minimum(sizes[row] - first, longest)
            full = size > 0
            bins, starts = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
            width = np.zeros(len(row), np.int64)
            own_bins, starts[full], own_lengths = pack_block(size[full], lengths)
            bins[full], width[full] = own_bins + next_id, own_lengths[own_bins]
            next_id += len(own_lengths)
            empty = ~full
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(first, pa.int64()),
                pa.array(size, pa.int32()), pa.array(bins, pa.int64(), mask=empty),
                pa.array(starts, pa.int32(), mask=empty), pa.array(width, pa.int32(), mask=empty),
            ], names=["doc_id", "piece", "first_token", "n_tokens", "sequence_id", "sequence_start",
                      "sequence_length"])

    source = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{n_tokens}`").cast("long"), F.lit(0)).alias("n_tokens"))
    return source.mapInArrow(run, PIECE_SCHEMA)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield _joined(held)
            held = []
    if any(b.num_rows for b in held):
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    return table["doc_id"].combine_chunks(), table["n_tokens"].to_numpy()

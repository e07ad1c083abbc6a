"""Token ids in Arrow stream files, cut into sequences of equal length.

Documents follow each other in order of their ids. Each record batch of a file holds fixed-size
lists: the ids of every sequence in the narrowest type that fits the vocabulary, a mask of the
positions in use and one of the positions that end a document, both as bits. A reader maps a file
into memory and has any sequence or mask as a view, without copying.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm.bpe import encoder
from proofbox.llm.files import new_file, open_file
from proofbox.llm.text import text_slices

SEQUENCE = 2048
#: Sequences in a record batch; only the last batch of a file has fewer.
BATCH = 256


def file_schema(n_ids: int, length: int = SEQUENCE) -> pa.Schema:
    ids = pa.uint16() if n_ids <= 1 << 16 else pa.uint32()
    bits = pa.list_(pa.uint8(), length // 8)
    return pa.schema({"ids": pa.list_(ids, length), "used": bits, "ends": bits, "documents": pa.list_(pa.int64())})


class SequenceWriter:
    """Appends documents to one file. ``documents`` lists, for each sequence, those ending there."""

    def __init__(self, out: pa.NativeFile, schema: pa.Schema):
        self.schema = schema
        self.stream = pa.ipc.new_stream(out, schema)
        self.length = schema.field("ids").type.list_size
        self.kind = schema.field("ids").type.value_type.to_pandas_dtype()
        self.ids: list[np.ndarray] = []
        self.ends: list[tuple[int, int | None]] = []
        self.held = 0

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids.astype(self.kind))
        self.held += len(ids)
        self.ends.append((self.held - 1, doc_id))
        if self.held >= 8 * BATCH * self.length:
            self._flush(self.held // (BATCH * self.length) * BATCH)

    def _flush(self, n_sequences: int) -> None:
        flat, size = np.concatenate(self.ids), n_sequences * self.length
        now = [e for e in self.ends if e[0] < size]
        values = np.zeros(size, self.kind)
        values[:len(flat)] = flat[:size]
        used, ends = np.zeros(size, bool), np.zeros(size, bool)
        used[:len(flat)] = True
        places = np.array([e[0] for e in now], np.int64)
        ends[places] = True
        bounds = np.searchsorted(places, np.arange(n_sequences + 1) * self.length).astype(np.int32)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)]
        lists += [pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(m, bitorder="little")), self.length // 8) for m in (used, ends)]
        lists.append(pa.ListArray.from_arrays(bounds, pa.array([e[1] for e in now], pa.int64())))
        whole = pa.RecordBatch.from_arrays(lists, schema=self.schema)
        for at in range(0, n_sequences, BATCH):
            self.stream.write_batch(whole.slice(at, BATCH))
        self.ids = [flat[size:]]
        self.ends = [(place - size, doc) for place, doc in self.ends[len(now):]]
        self.held = max(0, self.held - size)

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.stream.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        self.batches = list(pa.ipc.open_stream(open_file(path)))

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence ``i`` and its mask as bytes of eight positions, lowest bit first."""
        batch, row = self.batches[i // BATCH], i % BATCH
        return tuple(batch.column(c)[row].values.to_numpy(zero_copy_only=True) for c in ("ids", "used"))


def write_files(df: DataFrame, folder: str, vocabulary: str, end_id: int, doc_id: str = "doc_id",
                text: str = "text") -> list[tuple[str, int]]:
    """Encode whole texts, end each with ``end_id`` and write them in ascending order of their ids.

    Returns each file's path and number of ids, in order: one entry for each task. A null text is
    empty and has its end id only. Rows without an id come first; those that repeat one stand side
    by side.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, words, total = TaskContext.get().partitionId(), encoder(vocabulary), 0
        path = f"{folder}/{task:06}.arrows"
        with new_file(path) as out:
            writer = SequenceWriter(out, file_schema(max(words.tokens) + 1))
            for batch in text_slices(batches, "text"):
                coded = words.encode(batch.column("text"))
                ids, bounds = coded.values.to_numpy(), coded.offsets.to_numpy()
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                    writer.append(doc, np.append(ids[a:b], end_id))
                    total += int(b - a) + 1
            writer.close()
        yield pa.RecordBatch.from_pydict({"task": [task], "path": [path], "n_ids": [total]})

    source = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    written = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "task long, path string, n_ids long")
    return [(r.path, r.n_ids) for r in sorted(written.collect())]


def read_documents(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files, in their order: ``start``
    counts the ids of all documents before it, ``ids`` are little-endian 32-bit integers."""
    before = np.cumsum([0, *(n for _, n in files)]).tolist()
    rows = [(path, start) for (path, _), start in zip(files, before)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rest = np.zeros(0, np.uint32)
                for part in pa.ipc.open_stream(open_file(path)):
                    used, ends = (np.unpackbits(part.column(c).flatten().to_numpy(), bitorder="little").view(bool) for c in ("used", "ends"))
                    flat = np.concatenate([rest, part.column("ids").flatten().to_numpy()[used]]).astype("<u4")
                    bounds = np.r_[0, np.flatnonzero(ends) + 1 + len(rest)]
                    rest = flat[bounds[-1]:]
                    sizes = np.diff(bounds)
                    ids = pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(flat)])
                    yield pa.RecordBatch.from_arrays(
                        [part.column("documents").flatten(), pa.array(start + bounds[:-1]), pa.array(sizes), ids],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    start += int(bounds[-1])

    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(rows, "path string, start long").repartition(len(rows)).mapInArrow(run, schema)

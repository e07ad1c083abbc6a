"""Byte-pair encoding and decoding with a vocabulary file of the ``tokenizers`` library.

Covers vocabularies that work on words: the text is composed (NFC) and lower-cased, white space
separates, and the last symbol of each word carries an end mark. White space never joins two
words, so a text's ids are the ids of its words in order, and each distinct word is encoded once
per worker and then looked up.

Words are merged over contiguous arrays: one row per word holds its parts and, beside each part,
the rank of joining it with the next. Every step scans each row for its lowest rank, deletes the
boundary there and refreshes the two neighbouring ranks, for thousands of words at once. Runs of
letters longer than ``LONG`` symbols take the candidates from a heap instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from proofbox.llm.text import ids_by_word, split_words, text_slices

LONG = 256
_NEVER = np.int32(1 << 30)
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_PIECES_OF_LINES = regex.compile(_PIECES.pattern + r"|\n")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where
    it is printable Latin-1, else the next free one from U+0100 on."""
    out, free = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            out.append(chr(byte))
        else:
            out.append(chr(free))
            free += 1
    return out


def lowered(word: str) -> str:
    """Composed and lower-cased sign by sign: a capital sigma becomes the same letter everywhere."""
    if word.isascii():
        return word.lower()
    return unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3").lower()


class WordEncoder:
    """Encodes texts word by word. ``known`` maps words to their ids as little-endian 32-bit
    integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        self.split_special = regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(self.special)) + ")")
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.joined = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Of joining each left part with its right one; negative parts do not exist."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0),
                        self.order[at], _NEVER).astype(np.int32)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, a run of letters, a digit or a run of signs."""
        out: list[bytes] = [b""] * len(pieces)
        lengths = np.array([len(p) for p in pieces])
        low = 0
        for high in (8, 16, 48, LONG):
            chosen = np.flatnonzero((lengths > low) & (lengths <= high))
            rows = max(1, (1 << 20) // high)
            for at in range(0, len(chosen), rows):
                self._merge_rows([pieces[i] for i in chosen[at:at + rows]], chosen[at:at + rows], high, out)
            low = high
        for i in np.flatnonzero(lengths > LONG):
            out[i] = self._merge_long(pieces[i])
        return out

    def _merge_rows(self, pieces: list[bytes], index: np.ndarray, width: int, out: list[bytes]) -> None:
        sizes = np.array([len(p) for p in pieces])
        parts = np.full((len(pieces), width + 1), -1, np.int32)
        filled = np.arange(width + 1) < sizes[:, None]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        parts[filled] = self.inner[data]
        parts[np.arange(len(pieces)), sizes - 1] = self.last[data[np.cumsum(sizes) - 1]]
        ranks = np.full(parts.shape, _NEVER, np.int32)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        columns = np.arange(width)
        while len(parts):
            row = np.arange(len(parts))
            at = ranks.argmin(1)
            lowest = ranks[row, at]
            done = lowest == _NEVER
            if done.any():
                ready, ends = parts[done], np.cumsum(sizes[done]) * 4
                ids = ready[ready >= 0].astype("<u4").tobytes()
                for i, start, stop in zip(index[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[i] = ids[start:stop]
                going = ~done
                parts, ranks, sizes, index = parts[going], ranks[going], sizes[going], index[going]
                at, lowest, row = at[going], lowest[going], row[:going.sum()]
                if not len(parts):
                    break
            parts[row, at] = self.joined[lowest]
            shifted = columns + (columns > at[:, None])  # without the boundary after the joined part
            parts[:, :-1] = np.take_along_axis(parts, shifted, 1)
            ranks[:, :-1] = np.take_along_axis(ranks, shifted, 1)
            parts[:, -1], ranks[:, -1] = -1, _NEVER
            sizes = sizes - 1
            ranks[row, at] = self.ranks(parts[row, at], parts[row, at + 1])
            has_left = np.flatnonzero(at)
            before = at[has_left] - 1
            ranks[has_left, before] = self.ranks(parts[has_left, before], parts[has_left, before + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        data = np.frombuffer(piece, np.uint8)
        first = self.inner[data]
        first[-1] = self.last[data[-1]]
        rank_of = dict(zip(self.pairs.tolist(), self.order.tolist()))
        parts, n = first.tolist(), len(first)
        left, right = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := rank_of.get((a << 32) | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.joined[rank]), -1
            right[i] = right[j]
            if right[j] >= 0:
                left[right[j]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y >= 0 and (r := rank_of.get((parts[x] << 32) | parts[y])) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _pieces(self, word: str) -> list[str | int]:
        """What is merged on its own; special tokens are given as their ids."""
        if "<|" not in word:
            return _PIECES.findall(lowered(word))
        out: list[str | int] = []
        for part in self.split_special.split(word):
            out += [self.special[part]] if part in self.special else _PIECES.findall(lowered(part))
        return out

    def learn(self, words: list[str]) -> None:
        """Words without special tokens are split together, as the lines of one text."""
        plain, others = [w for w in words if "<|" not in w], [w for w in words if "<|" in w]
        split: list[str | int] = _PIECES_OF_LINES.findall(lowered("\n".join([*plain, ""])))
        for word in others:
            split += [*self._pieces(word), "\n"]
        pieces = list({p for p in split if isinstance(p, str)} - {"\n"})
        ids: dict[str | int, bytes] = dict(zip(pieces, self.merge([p.encode() for p in pieces])))
        ids |= {i: np.array([i], "<u4").tobytes() for i in self.special.values()} | {"\n": b""}
        coded = list(map(ids.__getitem__, split))
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        ends, data = np.cumsum(sizes)[sizes == 0].tolist(), b"".join(coded)  # only a line's end has no ids
        self.known.update(zip([*plain, *others], map(data.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. Only the distinct words of ``texts`` are handled one by one."""
        return ids_by_word(split_words(texts), self.known, self.learn)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by spaces, as the library decodes when a vocabulary has no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder a worker, kept from task to task."""
    return WordEncoder(path)


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, an ``array<int>`` of its token ids.

    ``vocabulary`` is a file that every executor can open. A null text counts as empty and has no
    ids. All other columns, repeated rows included, pass unchanged; a column already named ``ids``
    is replaced.
    """
    kept = [c for c in df.columns if c not in (text, ids)]
    source = df.select(*(f"`{c}`" for c in kept), f"`{text}`")
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), words.encode(batch.column(text))], names=[*kept, ids])

    return source.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the text of the ids in ``ids``; null and empty lists give an empty text."""
    kept = [c for c in df.columns if c != decoded]
    source = df.select(*(f"`{c}`" for c in kept))
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(decoded, T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [words.decode(x or ()) for x in part.column(ids).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, decoded])

    return source.mapInArrow(run, schema)


def count_tokens(df: DataFrame, vocabulary: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Replace column ``text`` by the number of its tokens, 0 for null and empty texts."""
    kept = [c for c in df.columns if c not in (text, n_tokens)]
    source = df.select(*(f"`{c}`" for c in kept), f"`{text}`")
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(n_tokens, T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in text_slices(batches, text):
            counts = pc.cast(pc.list_value_length(words.encode(batch.column(text))), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), counts], names=[*kept, n_tokens])

    return source.mapInArrow(run, schema)

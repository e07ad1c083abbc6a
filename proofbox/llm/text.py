"""Words and word shingles of texts, for operators that run Python on Arrow batches.

A word is a run of characters other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Bytes of text worked on at once; bounds the memory of the vectorised steps.
BLOCK_BYTES = 1 << 20

#: Words whose token ids a worker remembers: about 60 MB.
CACHED_WORDS = 300_000

#: The word cache in use. A worker that turns to another vocabulary gives up the one before.
_in_use: list[dict[str, bytes]] = [{}]

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_slices(batches: Iterable[pa.RecordBatch], *columns: str,
                max_bytes: int = 3 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, and at least one row."""
    for batch in batches:
        sizes = np.zeros(batch.num_rows, np.int64)
        for column in columns:
            lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
            sizes += np.asarray(lengths, dtype=np.int64)
        block = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words of all texts, coded by their distinct values, and where each text's words begin
    and the last one's end. An empty word stands before and after outer white space."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(split), out=bounds[1:])
    return bounds, split.flatten().dictionary_encode()


def ids_by_word(words: tuple[np.ndarray, pa.DictionaryArray], known: dict[str, bytes],
                learn: Callable[[list[str]], None]) -> pa.ListArray:
    """The token ids of each text from those of its words. ``known`` maps words to little-endian
    32-bit ids; ``learn`` adds the missing ones to it. It starts anew after CACHED_WORDS words."""
    if _in_use[0] is not known:
        _in_use[0].clear()
        _in_use[0] = known
    if len(known) > CACHED_WORDS:
        known.clear()
    bounds, coded = words
    distinct = coded.dictionary.to_pylist()
    learn([w for w in distinct if w not in known])
    ids = pa.array(map(known.__getitem__, distinct), pa.binary()).take(coded.indices)
    if not len(ids):
        return pa.array([[]] * (len(bounds) - 1), pa.list_(pa.int32()))
    ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1] // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, ids.buffers()[2]])
    return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), values)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash factor and of its inverse, grown to the longest block seen."""

    up = _powers(_FACTOR, BLOCK_BYTES)
    down = _powers(_INVERSE, BLOCK_BYTES)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n < len(cls.up):
            return cls.up, cls.down
        return _powers(_FACTOR, n), _powers(_INVERSE, n)


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts. ``lower`` maps A-Z to a-z first.
    Each hash is a polynomial over the word's bytes, taken as a difference of prefix sums, so no
    Python code runs per word.
    """
    encoded = [(t or "").encode() for t in texts]
    bounds = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in encoded], out=bounds[1:])
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):  # end the block at white space, further on if one word fills it
            back = np.flatnonzero(_IS_SPACE[data[at:end]])
            while not len(back) and end < len(data):
                end = min(end + BLOCK_BYTES, len(data))
                back = np.flatnonzero(_IS_SPACE[data[at:end]])
            end = at + int(back[-1]) + 1
        part = data[at:end]
        edge = np.diff(np.r_[True, _IS_SPACE[part]].astype(np.int8))
        first, last = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
        up, down = _Powers.get(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[part] if lower else part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` successive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_FACTOR) + words[k:k + n]
    return mix(out)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Per text the sorted, distinct hashes of its runs of ``size`` words, A-Z lower-cased.

    A text of fewer words has its whole word sequence as its one shingle; one without words has
    none.
    """
    words, bounds = word_hashes(texts, lower=True)
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        own = words[a:b]
        out.append(np.unique(window_hashes(own, min(size, len(own)))) if len(own) else own)
    return out

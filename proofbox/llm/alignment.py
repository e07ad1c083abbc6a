"""Which tokens of two vocabularies stand for the same text.

Vocabulary A is a byte-level one of the ``tokenizers`` library, B a SentencePiece model. The byte
offsets at which a token of A and one of B both end cut a text into groups, and the two tokens that
end there are linked. How often the corpus links two ids tells how well one stands for the other.

Most groups are one token of each side with the same bytes. For these a map from each id of A to the
id of B with its bytes is worked out beforehand, and they are counted in vectors as long as the
vocabulary. Only the links of irregular groups are shuffled as pairs of ids.

No token of either vocabulary reaches over the end of a word. So texts are cut into words with the
white space before them, and every worker aligns each distinct word once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from proofbox.llm.bpe import byte_symbols
from proofbox.llm.storage import stored
from proofbox.llm.text import text_slices

#: Aligned words that a worker remembers.
CACHED_WORDS = 60_000
#: Longer words are aligned anew each time.
CACHED_CHARS = 100

#: Words are encoded in runs of so many.
RUN = 2000

#: A word ends before a space or line feed that follows anything but white space.
WORD_END = r"([^\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}])([ \n])"
#: What counts as a letter, a digit or white space is settled for these characters: Latin,
#: punctuation, currencies, kana, common Han and Hangul. For others libraries can differ by their age.
NOT_SETTLED = re.compile("[^\x00-\u024f\u0300-\u036f\u2000-\u206f\u20a0-\u20ac\u3000-\u3029\u3041-\u3094\u30a1-\u30fe\u4e00-\u9fa5\uac00-\ud7a3]")
#: How the byte-level vocabulary parts a text before it merges bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def full_tokenizer(path: str) -> Tokenizer:
    """Takes much memory, so a worker loads it only for a text with characters that are not settled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class Word(NamedTuple):
    """The aligned tokens of one word: how many A, B and groups have; the groups as text, each with
    a semicolon behind it; the ids of A in exact groups; the other links."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    exact: bytes
    links: bytes


class Aligner:
    """Aligns words and remembers them. None stands for words that a side can't give back.

    A link of the ids a and b is the number ``a * size_b + b``.
    """

    def __init__(self, path_a: str, path_b: str):
        self.path_a, a = path_a, Tokenizer.from_file(path_a)
        self.b = b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        symbols = [a.id_to_token(i) for i in range(a.get_vocab_size())]
        bytes_a = [bytes(value[c] for c in s) if value.keys() >= set(s) else b"" for s in symbols]
        bytes_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("\u2581", " ").encode()
                   for i, p in enumerate(map(b.id_to_piece, range(b.vocab_size())))]
        usual = [i for i in range(b.vocab_size()) if not (b.is_byte(i) or b.is_control(i) or b.is_unknown(i))]
        if any(re.search(r"\S |.\n|\n.", bytes_b[i].decode()) for i in usual):
            raise ValueError(f"{path_b} has pieces that reach over the end of a word")
        ids_b = {bytes_b[i]: i for i in [*filter(b.is_byte, range(b.vocab_size())), *reversed(usual)]}
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([ids_b.get(x, -1) for x in bytes_a])
        self.size_b = b.vocab_size()
        self.bytes_a, self.bytes_b = (pa.array(side, pa.binary()) for side in (bytes_a, bytes_b))
        self.signs = pa.array([f"{i}{sign}".encode() for i in range(max(len(self.same), self.size_b)) for sign in ",|;"], pa.binary())
        special = set(a.get_added_tokens_decoder())
        self.fast_a = tiktoken.Encoding("vocabulary-a", pat_str=PARTS, special_tokens={}, mergeable_ranks={
            x: i for i, x in enumerate(bytes_a) if i not in special})
        self.known: dict[str, Word | None] = {}

    def words(self, texts: list[str]) -> list[Word | None]:
        new = [t for t in texts if t not in self.known]
        # One that ends in white space could form a token with the next.
        inner = [t for t in new if not t[-1].isspace()]
        runs = [*(inner[at:at + RUN] for at in range(0, len(inner), RUN)), *([t] for t in new if t[-1].isspace())]
        found = {t: word for run in runs for t, word in zip(run, self._aligned(run))}
        out = [found[t] if t in found else self.known[t] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known.update((t, word) for t, word in found.items() if len(t) <= CACHED_CHARS)
        return out

    def _aligned(self, texts: list[str]) -> list[Word | None]:
        joined = "".join(texts)
        if NOT_SETTLED.search(joined):
            a = np.array(full_tokenizer(self.path_a).encode(joined, add_special_tokens=False).ids, np.int64)
        else:
            a = np.array(self.fast_a.encode_ordinary(joined), np.int64)
        # B puts a space before each text. After a line feed, which no token joins, the words are as inside a text.
        b = np.array(self.b.encode(f"\n{joined}")[2:], np.int64)
        data = joined.encode()
        sides = [table.take(pa.array(ids)) for table, ids in ((self.bytes_a, a), (self.bytes_b, b))]
        if all(_joined(side) == data for side in sides):
            return self._align(texts, a, b, *(np.cumsum(np.asarray(pc.binary_length(side), np.int64)) for side in sides))
        if len(texts) == 1:
            return [None]
        half = len(texts) // 2
        return self._aligned(texts[:half]) + self._aligned(texts[half:])

    def _align(self, texts: list[str], a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> list[Word]:
        """The words from the tokens of all of them and the offsets at which each token ends."""
        ends = np.zeros((2, end_a[-1] + 1), bool)  # by offset
        ends[0, end_a], ends[1, end_b] = True, True
        closes_a, closes_b = ends[1, end_a], ends[0, end_b]
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)  # of each group
        link_a, link_b = a[last_a], b[last_b]
        exact = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1) & (self.same[link_a] == link_b)

        # Each group's tokens of A, then those of B, each with the sign that follows it.
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        signs = np.zeros(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = 3 * a + closes_a
        signs[np.arange(len(b)) + (last_a + 1)[group_b]] = 3 * b + 2 * closes_b
        written = self.signs.take(pa.array(signs))
        text, at = _joined(written), np.r_[0, np.cumsum(np.asarray(pc.binary_length(written), np.int64))]

        words = np.r_[0, np.cumsum([len(t.encode()) for t in texts])]
        until_a, until_b, until_group = (np.searchsorted(x, words, "right") for x in (end_a, end_b, end_a[last_a]))
        before = np.r_[0, np.cumsum(exact)][until_group]
        cuts = zip(at[until_a + until_b].tolist(), (4 * before).tolist(), (8 * (until_group - before)).tolist())
        exact_ids, links = link_a[exact].astype(np.int32).tobytes(), (link_a * self.size_b + link_b)[~exact].tobytes()
        return [Word(*n, text[t:t_end], exact_ids[e:e_end], links[i:i_end]) for n, ((t, e, i), (t_end, e_end, i_end))
                in zip(zip(*(np.diff(x).tolist() for x in (until_a, until_b, until_group))), pairwise(cuts))]


def _joined(parts: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(parts)], parts), b"")[0].as_py()


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Each text with a space before it, cut into words with the white space before them."""
    spaced = pc.binary_join_element_wise("", texts, " ")
    cut = next(c for c in map(chr, range(0xE000, 0x110000)) if not pc.any(pc.match_substring(spaced, c)).as_py())
    return pc.split_pattern(pc.replace_substring_regex(spaced, WORD_END, rf"\1{cut}\2"), cut)


def _of_texts(values: list[bytes], codes: pa.Array, bounds: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of the words ``codes`` one after the other, and where those of each text begin."""
    taken = pa.array(values, pa.large_binary()).take(codes)
    ends = np.r_[0, np.cumsum(np.asarray(pc.binary_length(taken), np.int64))]
    return np.frombuffer(taken.buffers()[2] or b"", kind, ends[-1] // np.dtype(kind).itemsize), ends[bounds] // np.dtype(kind).itemsize


def align(df: DataFrame, path_a: str, path_b: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by n_a, n_b and n_groups (long), groups_sha256, exact (ids of A in exact
    groups) and links (each other link and how often the text has it)."""
    kept = [c for c in df.columns if c != text]
    added = "n_a long, n_b long, n_groups long, groups_sha256 string, exact array<int>, links map<long,int>"
    nothing = Word(0, 0, 0, b"", b"", b"")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = aligner(path_a, path_b)
        for batch in text_slices(batches, text, max_bytes=1 << 20):
            texts = pc.fill_null(batch.column(text), "")
            words = spaced_words(texts)
            coded = words.flatten().dictionary_encode()
            entries = vocabularies.words(coded.dictionary.to_pylist())
            codes, bounds = coded.indices.to_numpy(), np.r_[0, np.cumsum(np.asarray(pc.list_value_length(words), np.int64))]
            lost = np.array([w is None for w in entries])
            unusable = np.add.reduceat(lost[codes], bounds[:-1]) + (np.asarray(pc.binary_length(texts)) == 0) > 0
            if unusable.any():
                codes = np.where(np.repeat(unusable, np.diff(bounds)), len(entries), codes)
            entries = [w or nothing for w in entries] + [nothing]

            counts = np.array([w[:3] for w in entries], np.int64)
            sums = np.stack([np.add.reduceat(c[codes], bounds[:-1]) for c in counts.T])
            columns = [_of_texts([w[i] for w in entries], pa.array(codes), bounds, kind) for i, kind in ((3, np.uint8), (4, np.int32), (5, np.int64))]
            (groups, cuts), (exact, exact_cuts), (links, link_cuts) = columns
            digests = [hashlib.sha256(groups[start:end - 1]).hexdigest() if end > start else "" for start, end in pairwise(cuts.tolist())]
            per_text, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(link_cuts)) << 32 | links, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept), *map(pa.array, sums), pa.array(digests),
                pa.ListArray.from_arrays(exact_cuts.astype(np.int32), exact),
                pa.MapArray.from_arrays(np.searchsorted(per_text >> 32, np.arange(len(texts) + 1)).astype(np.int32),
                                        per_text & 0xFFFFFFFF, pa.array(times, pa.int32()))],
                names=[*kept, "n_a", "n_b", "n_groups", "groups_sha256", "exact", "links"])

    source = df.select(*(F.col(f"`{c}`") for c in (*kept, text)))
    schema = T.StructType([*(source.schema[c] for c in kept), *T.StructType.fromDDL(added)])
    return source.mapInArrow(run, schema)


def exact_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """How many exact groups each id of A has: a vector for each task, added up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("exact").flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "n"])

    out = np.zeros(size, np.int64)
    for i, n in aligned.select("exact").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        out[i] = n  # no more rows than the vocabulary has ids
    return out


def link_quality(df: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``df``: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A pair of ids counts as often as the corpus links it. count_sum adds this up over the links of a
    text; n_best are those links whose id of B has no pair that counts more. groups_sha256 is the
    digest of the groups as ids: ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty, or not given back
    byte by byte by both vocabularies have zeros and an empty digest. Special tokens in a text are
    plain text. Rows may repeat or have no id.
    """
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(f"`{text}`").alias("text"))
    aligned = stored(align(rows, path_a, path_b), "aligned")
    same, size_b = aligner(path_a, path_b).same, aligner(path_a, path_b).size_b
    exact = exact_counts(aligned, len(same))
    of_row = aligned.select("row", F.explode("links").alias("link", "n"))
    links = stored(of_row.groupBy("link").agg(F.sum("n").alias("count")), "link-counts")

    # The highest count of each id of B: no more rows than its vocabulary has ids.
    id_b = F.col("link") % size_b
    highest = dict(links.groupBy(id_b).agg(F.max("count")).collect())
    for i in np.flatnonzero(exact).tolist():
        highest[int(same[i])] = max(highest.get(int(same[i]), 0), int(exact[i]))
    best = np.array([highest.get(i) == n for i, n in zip(same.tolist(), exact.tolist())])
    counted = links.join(F.broadcast(df.sparkSession.createDataFrame(list(highest.items()), "id_b long, highest long")), id_b == F.col("id_b"))
    irregular = (of_row.join(counted.select("link", "count", (F.col("count") == F.col("highest")).alias("best")), "link")
                 .groupBy("row").agg(F.sum(F.col("n") * F.col("count")).alias("more_sum"),
                                     F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best")))
    return (_exact_sums(aligned.drop("links"), exact, best).join(irregular, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256"))


def _exact_sums(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Replace ``exact`` by count_sum and n_best over the exact groups."""
    kept = [c for c in aligned.columns if c != "exact"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("exact")
            ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(ids), np.int64))]
            flat = ids.flatten().to_numpy()
            sums = (np.diff(np.r_[0, np.cumsum(values[flat])][ends]) for values in (counts, best.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "count_sum", "n_best"])

    schema = T.StructType([*(aligned.schema[c] for c in kept), *T.StructType.fromDDL("count_sum long, n_best long")])
    return aligned.select(*kept, "exact").mapInArrow(run, schema)

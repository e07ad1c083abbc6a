"""Quality rules: base counts of a text, and how a public tokeniser copes with it.

A tokeniser needs few tokens for text like that which its vocabulary was made from. Measured are
the characters for each token, the share of tokens that stand for single bytes, and the entropy of
the tokens. What is usual differs by language and, for the entropy, by length. So each language has
its own bands for texts of about one length, taken from all such documents; a document outside a
band is rejected. No language is judged by what is usual in another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofbox.llm.storage import stored
from proofbox.llm.text import WHITE_SPACE, ids_by_word, mix, split_words, text_slices, window_hashes

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

MEASURES = (("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
            ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()), ("chars_per_token", T.DoubleType()),
            ("byte_share", T.DoubleType()), ("token_entropy", T.DoubleType()))

#: A band reaches this many interquartile ranges to either side of the median, and at least LEAST.
REACH = 2.0
LEAST = {"chars_per_token": 0.2, "byte_share": 0.05, "token_entropy": 0.3}
#: Documents that it takes to tell what is usual.
ENOUGH = 20


class Vocabulary:
    """Pieces of words under a SentencePiece model."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) or self.model.is_unknown(i) for i in range(self.model.vocab_size())])
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        for word, ids in zip(words, self.model.encode(words, num_threads=1) if words else []):
            self.known[word] = np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def repeated_words(bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Per text, its words that lie in a window of WINDOW words found twice or more in the text."""
    n_texts = len(bounds) - 1
    text = np.repeat(np.arange(n_texts), np.diff(bounds))
    if len(codes) < WINDOW:
        return np.zeros(n_texts, np.int64)
    windows = window_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), WINDOW)
    start = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
    keys = windows[start] ^ mix(text[start].astype(np.uint64))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = start[order[np.r_[False, same] | np.r_[same, False]]]
    edges = np.zeros(len(codes) + WINDOW + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    return np.bincount(text, np.cumsum(edges)[:len(codes)] > 0, n_texts).astype(np.int64)


def repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def entropies(ids: pa.ListArray) -> np.ndarray:
    """Bits for each token of each text, from the text's own token frequencies."""
    sizes = np.asarray(pc.list_value_length(ids), np.int64)
    text = np.repeat(np.arange(len(ids)), sizes)
    keys = np.sort((text << 32) | ids.flatten().to_numpy())
    first = np.flatnonzero(np.r_[True, np.diff(keys) != 0]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    own = keys[first] >> 32
    share = counts / np.maximum(sizes, 1)[own]
    return np.bincount(own, -share * np.log2(share), len(ids))


def measure(df: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Replace column ``text`` by the MEASURES of the whole text.

    ``model`` is a SentencePiece file that every executor can open. Texts without words, null ones
    included, have zeros throughout. Columns already named as a measure are replaced.
    """
    names = [c for c, _ in MEASURES]
    kept = [c for c in df.columns if c not in (text, *names)]
    source = df.select(*(F.col(f"`{c}`") for c in (*kept, text)))
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, t) for c, t in MEASURES)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in text_slices(batches, text):
            texts = pc.fill_null(batch.column(text), "")
            bounds, coded = _without_empty(*split_words(texts))
            n = len(texts)
            owner = np.repeat(np.arange(n), np.diff(bounds))
            codes = coded.indices.to_numpy()
            chars = np.asarray(pc.utf8_length(coded.dictionary), np.int64)
            word_chars = np.bincount(owner, chars[codes], n).astype(np.int64) if len(codes) else np.zeros(n, np.int64)
            ids = ids_by_word((bounds, coded), pieces.known, pieces.learn)
            tokens = np.asarray(pc.list_value_length(ids), np.int64)
            flat = ids.flatten().to_numpy()
            as_bytes = np.bincount(np.repeat(np.arange(n), tokens), pieces.is_byte[flat], n) if len(flat) else np.zeros(n)
            columns = [np.diff(bounds), word_chars, np.asarray(pc.count_substring_regex(texts, SYMBOLS), np.int64),
                       np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64),
                       repeated_words(bounds, codes), word_chars / np.maximum(tokens, 1),
                       as_bytes / np.maximum(tokens, 1), entropies(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, columns)], names=[*kept, *names])

    return source.mapInArrow(run, schema)


def _without_empty(bounds: np.ndarray, coded: pa.DictionaryArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Drop the empty words that stand before and after outer white space."""
    full = np.asarray(pc.binary_length(coded.dictionary))[coded.indices.to_numpy()] > 0 if len(coded) else np.zeros(0, bool)
    before = np.r_[0, np.cumsum(full)]
    return before[bounds], pa.DictionaryArray.from_arrays(coded.indices.filter(pa.array(full)), coded.dictionary)


def language(lang: Column) -> Column:
    """The two- or three-letter code that a language tag begins with, or 'und'."""
    code = F.regexp_extract(F.lower(F.coalesce(lang, F.lit(""))), r"^([a-z]{2,3})([-_].*)?$", 1)
    return F.when(code == "", "und").otherwise(code)


def length_class(n_words: Column) -> Column:
    """Texts of one class differ in length by a factor of 1.4 at most."""
    return F.floor(2 * F.log2(F.greatest(n_words, F.lit(1)))).cast("int")


def bands(measured: DataFrame) -> DataFrame:
    """The lowest and highest usual value of each measure, by __lang and __size, from all documents
    that pass the base rules. Groups of under ENOUGH documents take in those of the next shorter and
    next longer class of their language; where these are too few as well, there are no bands."""
    limits = [F.count("*").alias("n")]
    for name, least in LEAST.items():
        q = F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)
        reach = F.greatest(F.lit(least), REACH * (q[2] - q[0]))
        limits += [(q[1] - reach).alias(f"{name}_low"), (q[1] + reach).alias(f"{name}_high")]
    passed = measured.where(~F.col("base_failed")).select("__lang", "__size", *LEAST)
    groups = passed.groupBy("__lang", "__size").agg(F.count("*").alias("n"))
    nearby = F.when(F.col("n") >= ENOUGH, F.array("__size")).otherwise(F.array(F.col("__size") - 1, "__size", F.col("__size") + 1))
    sources = groups.select("__lang", F.col("__size").alias("__for"), F.explode(nearby).alias("__size"))
    return (passed.join(F.broadcast(sources), ["__lang", "__size"]).drop("__size").withColumnRenamed("__for", "__size")
            .groupBy("__lang", "__size").agg(*limits).where(F.col("n") >= ENOUGH).drop("n"))


def judge(df: DataFrame, model: str, text: str = "text", lang: str = "lang") -> DataFrame:
    """Replace column ``text`` by the measures, base_failed and kept.

    The base rules reject texts of under 10 words and those with more than a fifth of their words
    in repeated windows. What passes them is kept if its characters for each token, byte share and
    token entropy lie within the bands of its language and length, or if its language has too few
    documents of about that length to have bands. Null texts fail the base rules. Columns already
    named as an added one are replaced.
    """
    kept = [c for c in df.columns if c not in (text, "base_failed", "kept")]
    source = df.select(*(F.col(f"`{c}`") for c in kept), language(F.col(f"`{lang}`")).alias("__lang"), F.col(f"`{text}`"))
    measured = (measure(source, model, text)
                .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
                .withColumn("__size", length_class(F.col("n_words"))))
    measured = stored(measured, "text-measures")
    limits = stored(bands(measured).coalesce(1), "bands")  # a row for each language and length: small enough to broadcast
    own = limits.select("__lang", "__size", F.struct(*(c for c in limits.columns if c[:2] != "__")).alias("__own"))
    judged = measured.join(own, ["__lang", "__size"], "left")
    within = F.lit(True)
    for name in LEAST:
        within = within & F.col(name).between(F.col("__own")[f"{name}_low"], F.col("__own")[f"{name}_high"])
    return (judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .drop("__lang", "__size", "__own"))

"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is trained on texts labelled toxic, one on ordinary ones. Both predict a word letter by
letter from the letters before it, so that they also judge inflected and unseen forms. Where a
class has not seen a run of letters, it backs off to continuation counts that both classes share:
a rare expression then tells the classes apart only where one of them knows better.

A word's evidence is the difference of its two log-likelihoods. A document has two figures: the
mean evidence of its words, which is the length-normalised difference of the whole text, and the
strongest evidence of one word, which a long text cannot dilute. A logistic curve turns them into
a score.

Because the shared part is the same for both classes, the difference is a constant for every known
run of letters, and for every known context followed by an unseen letter. The model is these two
tables. Up to MAX_RUNS runs they are held in memory; longer ones stay tables in Spark, which the
words of the texts are joined to. The scores are the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofbox.llm.storage import stored
from proofbox.llm.text import mix, split_words, text_slices

ORDER = 5
DISCOUNT = 0.75
BEFORE, AFTER = "\x02", "\x03"

#: Most runs of letters that a model holds in memory: under 100 MB on the driver.
MAX_RUNS = 1_000_000
#: Most labelled texts that the logistic curve is fitted on.
MAX_CURVE_TEXTS = 20_000


@dataclass
class Model:
    """Sorted hashes of letter runs and of contexts, with the evidence of each, and the curve. Where
    they are too many for memory, ``table`` has them all as (run, evidence)."""

    runs: np.ndarray
    run_evidence: np.ndarray
    contexts: np.ndarray
    context_evidence: np.ndarray
    curve: np.ndarray
    table: DataFrame | None = None


def _runs(word: str) -> Column:
    """The runs of ORDER letters of the words in a column, one for each letter and one for the end."""
    padded = F.concat(F.lit(BEFORE * (ORDER - 1)), word, F.lit(AFTER))
    return F.transform(F.sequence(F.lit(1), F.char_length(padded) - (ORDER - 1)), lambda i: F.substring(padded, i, F.lit(ORDER)))


def count_runs(labelled: DataFrame) -> DataFrame:
    """How often each run of ORDER letters stands in ordinary and in toxic texts. ``labelled`` has
    the columns text and toxic (0 or 1)."""
    words = (labelled.select("toxic", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
             .where("word <> ''").groupBy("word", "toxic").agg(F.count("*").alias("n")))
    runs = words.select("toxic", "n", F.explode(_runs("word")).alias("run"))
    return runs.groupBy("run").agg(F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("ordinary"),
                                   F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"))


def evidence_tables(counts: list[tuple[str, int, int]]) -> tuple[dict[str, float], dict[str, float]]:
    """Evidence of every known run, and of every known context before a letter not seen there."""
    shared: list[Counter] = [Counter() for _ in range(ORDER)]
    level = {run for run, _, _ in counts}
    while level and len(next(iter(level))) > 1:
        size = len(next(iter(level))) - 1
        for run in level:
            shared[size][run[1:]] += 1
        level = set(shared[size])
    totals, kinds = Counter(), Counter()
    for table in shared:
        for run, n in table.items():
            totals[run[:-1], len(run)] += n
            kinds[run[:-1], len(run)] += 1
    memo: dict[str, float] = {"": 1 / 256}

    def backoff(run: str) -> float:
        """Shared probability of the last letter of a known run after the others."""
        if run not in memo:
            key = run[:-1], len(run)
            memo[run] = (max(shared[len(run)][run] - DISCOUNT, 0) + DISCOUNT * kinds[key] * backoff(run[1:])) / totals[key]
        return memo[run]

    seen, types = (Counter(), Counter()), (Counter(), Counter())
    for run, *own in counts:
        for y, n in enumerate(own):
            if n:
                seen[y][run[:-1]] += n
                types[y][run[:-1]] += 1

    def rest(y: int, context: str) -> float:
        return DISCOUNT * types[y][context] / seen[y][context] if seen[y][context] else 1.0

    runs = {}
    for run, *own in counts:
        context, below = run[:-1], backoff(run[1:])
        p = [(max(n - DISCOUNT, 0) / seen[y][context] if n else 0) + rest(y, context) * below for y, n in enumerate(own)]
        runs[run] = log(p[1] / p[0])
    contexts = {c: log(rest(1, c) / rest(0, c)) for c in seen[0].keys() | seen[1].keys()}
    return runs, contexts


def evidence_table(counts: DataFrame) -> DataFrame:
    """What evidence_tables gives, as one table (run, evidence) from counts of any number."""
    level, shared = counts, {}
    for size in range(ORDER - 1, 0, -1):
        level = shared[size] = stored(level.groupBy(F.substring("run", 2, size).alias("run")).agg(F.count("*").alias("n")), "shared-runs")
    below = None
    for size in range(1, ORDER):
        level = shared[size].withColumn("context", F.substring("run", 1, size - 1)).withColumn("ending", F.substring("run", 2, size))
        level = level.join(level.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")), "context")
        level = level.withColumn("below", F.lit(1 / 256)) if below is None else level.join(below, "ending")
        p = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("below")) / F.col("total")
        below = stored(level.select(F.col("run").alias("ending"), p.alias("below")), "backoff")

    runs = counts.withColumn("context", F.substring("run", 1, ORDER - 1)).withColumn("ending", F.substring("run", 2, ORDER))
    classes = ("ordinary", "toxic")
    contexts = stored(runs.groupBy("context").agg(
        *(F.sum(c).alias(f"{c}_seen") for c in classes),
        *(F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in classes)), "contexts")
    rest = {c: F.when(F.col(f"{c}_seen") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_seen")).otherwise(1.0) for c in classes}
    p = {c: F.when(F.col(c) > 0, (F.col(c) - DISCOUNT) / F.col(f"{c}_seen")).otherwise(0.0) + rest[c] * F.col("below") for c in classes}
    known = runs.join(contexts, "context").join(below, "ending").select("run", F.log(p["toxic"] / p["ordinary"]).alias("evidence"))
    return stored(known.union(contexts.select("context", F.log(rest["toxic"] / rest["ordinary"]))), "evidence")


def _hashes(letters: np.ndarray, size: int) -> np.ndarray:
    """For each position the hash of the ``size`` letters that end there."""
    out = np.zeros(len(letters), np.uint64)
    for back in range(size):
        out[back:] += letters[:len(letters) - back] * np.uint64((0x9E3779B97F4A7C15 * (2 * back + 1)) % (1 << 64))
        out[back:] ^= out[back:] >> np.uint64(29)
    return mix(out)


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _table(evidence: dict[str, float], size: int) -> tuple[np.ndarray, np.ndarray]:
    keys = _hashes(_letters("".join(evidence)), size)[size - 1::size]
    order = np.argsort(keys)
    return keys[order], np.fromiter(evidence.values(), np.float64, len(evidence))[order]


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def word_evidence(model: Model, words: list[str]) -> np.ndarray:
    """The difference of toxic and ordinary log-likelihood of every word."""
    if not words or not len(model.runs):
        return np.zeros(len(words))
    pad = BEFORE * (ORDER - 1)
    letters = _letters(pad + (AFTER + pad).join(words) + AFTER)
    lengths = np.array([len(w) + ORDER for w in words])
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - (ends - lengths)[word]
    own = np.flatnonzero(place >= ORDER - 1)
    found, evidence = _look_up(model.runs, model.run_evidence, _hashes(letters, ORDER)[own])
    unseen = np.flatnonzero(~found)
    evidence[unseen] = _look_up(model.contexts, model.context_evidence, _hashes(letters, ORDER - 1)[own[unseen] - 1])[1]
    return np.bincount(word[own], evidence, len(words))


def figures(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean and strongest evidence of each text's words; 0 for texts without words."""
    bounds, coded = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    words = coded.dictionary.to_pylist()
    known = np.array([bool(w) for w in words], bool)
    evidence = np.where(known, word_evidence(model, words), 0.0) if words else np.zeros(0)
    codes = coded.indices.to_numpy()
    own = np.r_[evidence[codes], 0.0]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    n = np.bincount(text, known[codes], len(texts)) if len(codes) else np.zeros(len(texts))
    some = np.flatnonzero(np.diff(bounds))
    mean, strongest = np.zeros(len(texts)), np.zeros(len(texts))
    mean[some] = np.add.reduceat(own, bounds[some])[:len(some)] if len(some) else 0
    strongest[some] = np.maximum.reduceat(own, bounds[some]) if len(some) else 0
    return mean / np.maximum(n, 1), np.maximum(strongest, 0)


def _inputs(mean: np.ndarray, strongest: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(mean)), np.clip(mean, -3, 3), np.log1p(strongest)])


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps; both classes weigh the same."""
    weights = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - y)) + ridge @ w
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(bend, slope)
        w -= np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return w


def fit(labelled: DataFrame, max_runs: int = MAX_RUNS, max_curve_texts: int = MAX_CURVE_TEXTS) -> Model:
    """Train on ``labelled`` (text; toxic 0 or 1; rows with a null in either are left out).

    Three quarters of the texts, told by a hash, give the counts and the others the curve. Without
    texts of both classes every score is 0.5.
    """
    labelled = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
                .where("text is not null and toxic in (0, 1)"))
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    counts = stored(count_runs(labelled.where(part != 0)), "letter-runs")
    large = counts.count() > max_runs
    table = (counts.limit(0) if large else counts).toArrow()
    runs, contexts = evidence_tables(list(zip(*(table[c].to_pylist() for c in ("run", "ordinary", "toxic")))))
    model = Model(*_table(runs, ORDER), *_table(contexts, ORDER - 1), np.zeros(3), evidence_table(counts) if large else None)
    sample = labelled.where(part == 0).orderBy(F.xxhash64(F.lit("curve"), "text")).limit(max_curve_texts)
    seen = _measure(sample, model).select("toxic", "mean_evidence", "strongest_evidence").toArrow()
    y = seen["toxic"].to_numpy().astype(float)
    if 0 < y.sum() < len(y):
        model.curve = fit_curve(_inputs(seen["mean_evidence"].to_numpy(), seen["strongest_evidence"].to_numpy()), y)
    return model


def _measure(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    added = ("mean_evidence", "strongest_evidence", "toxicity")
    kept = [c for c in df.columns if c not in (text, *added)]
    source = df.select(*(F.col(f"`{c}`") for c in (*kept, text)))
    if model.table is not None:
        return _measure_by_joins(source, model, text)
    schema = T.StructType([*(df.schema[c] for c in (*kept, text)), *(T.StructField(c, T.DoubleType()) for c in added)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            mean, strongest = figures(model, batch.column(text))
            score = 1 / (1 + np.exp(-np.clip(_inputs(mean, strongest) @ model.curve, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(mean), pa.array(strongest), pa.array(score)], names=[*kept, text, *added])

    return source.mapInArrow(run, schema)


def _measure_by_joins(df: DataFrame, model: Model, text: str) -> DataFrame:
    """The same figures, with the evidence of each distinct word worked out from ``model.table``."""
    texts = stored(df.withColumn("__row", F.monotonically_increasing_id()), "numbered-texts")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            bounds, coded = split_words(pc.utf8_lower(pc.fill_null(batch.column(text), "")))
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            own, n = np.unique(owner << 32 | coded.indices.to_numpy().astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("__row").take(pa.array(own >> 32)), coded.dictionary.take(pa.array(own & 0xFFFFFFFF)).cast(pa.string()),
                 pa.array(n.astype(np.int64))], names=["__row", "word", "n"])

    words = stored(texts.select("__row", F.col(f"`{text}`")).mapInArrow(count_words, "__row long, word string, n long")
                   .where("word <> ''"), "words")
    runs = words.select("word").distinct().select("word", F.explode(_runs("word")).alias("run"))
    contexts = model.table.select(F.col("run").alias("context"), F.col("evidence").alias("unseen"))
    known = (runs.withColumn("context", F.substring("run", 1, ORDER - 1)).join(model.table, "run", "left").join(contexts, "context", "left")
             .groupBy("word").agg(F.sum(F.coalesce("evidence", "unseen", F.lit(0.0))).alias("evidence")))
    found = words.join(known, "word").groupBy("__row").agg(
        (F.sum(F.col("n") * F.col("evidence")) / F.sum("n")).alias("mean_evidence"),
        F.greatest(F.max("evidence"), F.lit(0.0)).alias("strongest_evidence"))
    mean, strongest = (F.coalesce(c, F.lit(0.0)) for c in ("mean_evidence", "strongest_evidence"))
    level, by_mean, by_strongest = map(float, model.curve)
    total = level + by_mean * F.greatest(F.least(mean, F.lit(3.0)), F.lit(-3.0)) + by_strongest * F.log1p(strongest)
    score = 1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))
    return texts.join(found, "__row", "left").select(
        *(F.col(f"`{c}`") for c in df.columns), mean.alias("mean_evidence"), strongest.alias("strongest_evidence"), score.alias("toxicity"))


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the two figures it rests on, mean_evidence and
    strongest_evidence, for the whole of every text.

    Null and empty texts have no evidence and get the score of that. Columns already named as the
    added ones are replaced.
    """
    return _measure(df, model, text).select(
        *(F.col(f"`{c}`") for c in df.columns if c not in ("mean_evidence", "strongest_evidence", "toxicity")),
        "mean_evidence", "strongest_evidence", "toxicity")

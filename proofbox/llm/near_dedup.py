"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles. In a SuperMinHash signature each shingle draws its
ranks for the slots from one random permutation, not independently, which lowers the variance of
the estimated similarity; and once every slot holds a rank from the steps so far, later steps
cannot change it, so that long texts stop after a few.

Documents with equal sets are collapsed first. Signatures are cut into bands, and each document is
compared with the first one in every bucket that it shares. These candidates are confirmed on
their full shingle sets, and union-find groups what is linked. A bucket of n documents gives n - 1
candidates, not all pairs. Where a bucket still holds several groups, a document of one of them,
another for every bucket and round, meets those of all others, as long as that joins many groups.

Whatever documents then share a bucket but no group are all compared, in blocks that hold their full
sets: first by the signatures, and where these are alike enough, on the sets. So each pair that
shares a bucket is either compared or already in one group. Two blocks give no more links than it
takes to join their groups, however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.llm.components import UnionFind, components
from proofbox.llm.storage import stored
from proofbox.llm.text import mix, shingle_sets, text_slices

#: Two documents of similarity 0.8 miss each other in all bands once in 300,000 times.
BANDS, ROWS = 42, 6
SLOTS = BANDS * ROWS
#: Shingles of a block, whose documents are all compared with those of another block. This is about
#: half a megabyte; only a longer document fills more.
BLOCK = 1 << 16
#: Up to so many ids, some 10 MB, are sent to the texts; more are shuffled together with these.
SENT_IDS = 500_000
#: Signatures may agree in so many standard deviations less than linked documents do on average.
#: A pair of similarity 0.8 falls below that about once in a million times.
SPREAD = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RANK_BITS = 24


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` values for every shingle set; equal values estimate the similarity.

    Step j gives every shingle a random rank in [j, j + 1) for the next slot of its own random
    permutation of the slots. Each slot keeps its lowest rank.
    """
    n = len(sets)
    lowest = np.full(n * slots, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    shingle = np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint64)
    swaps: list[np.ndarray] = []  # the slot that each step exchanged with slot j, by shingle
    for j in range(slots):
        if not len(owner):
            break
        drawn = mix(shingle + np.uint64((j + 1) * int(_STEP) % (1 << 64)))
        rank = (drawn >> np.uint64(64 - _RANK_BITS)).astype(np.uint32)
        swap = j + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int32)
        slot = swap
        for i in range(j - 1, -1, -1):  # where the slot's content came from
            slot = np.where(slot == swaps[i], i, slot)
        np.minimum.at(lowest, owner * slots + slot, np.uint32(j << _RANK_BITS) + rank)
        swaps.append(swap.astype(np.int32))
        full = lowest.reshape(n, slots).max(1) < ((j + 1) << _RANK_BITS)
        if full.any():
            going = ~full[owner]
            owner, shingle = owner[going], shingle[going]
            swaps = [s[going] for s in swaps]
    return lowest.reshape(n, slots)


def band_hashes(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit hash for each band of each signature; bands never share a hash by position."""
    n, slots = signature.shape
    out = np.broadcast_to(np.arange(slots // rows, dtype=np.uint64), (n, slots // rows)) * _STEP
    for row in range(rows):
        out = mix(out * _STEP + signature[:, row::rows])
    return out.view(np.int64)


def profiles(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size, a 128-bit key of the whole set, the band hashes, and the last byte of each slot of
    the signature (``sketch``), for every (doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", max_bytes=1 << 20):
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            signature = signatures(sets)
            bands = band_hashes(signature)
            keys = [np.array([mix(s ^ np.uint64(c)).sum() for s in sets], np.uint64).view(np.int64) for c in (0, 0x5851F42D4C957F2D)]
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, keys),
                pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                pa.array([row.tobytes() for row in signature.astype(np.uint8)], pa.binary())],
                names=["doc_id", "n_shingles", "key1", "key2", "bands", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, sketch binary")


def texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is a ``node``. Few ids are sent to the texts, so that the texts
    of all other documents need not be shuffled."""
    nodes = stored(nodes.select(F.col("node").alias("doc_id")).distinct(), "wanted-texts")
    return docs.join(nodes.hint("broadcast" if nodes.count() <= SENT_IDS else "shuffle_hash"), "doc_id", "left_semi")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node, n_shingles, first) of (node, n_shingles, bands): every bucket that holds several nodes,
    with the smallest of them. Most buckets hold one, and need not be shuffled again."""
    rows, bucket = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket")), Window.partitionBy("bucket")
    return (rows.select("bucket", "node", "n_shingles", F.min("node").over(bucket).alias("first"), F.max("node").over(bucket).alias("last"))
            .where("first < last").drop("last"))


def pairs_across_groups(rows: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Candidates (a, b) from (bucket, node) between nodes that ``groups`` does not yet connect.

    Each bucket draws one of its groups and a node of it, which meets the nodes of the others. A
    small group is drawn as often as a large one, so that a link between both is soon found.
    """
    rows = (rows.join(groups.hint("shuffle_hash"), "node", "left")
            .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    drawn = F.struct(F.xxhash64(F.lit(turn), "bucket", "component").alias("by_group"),
                     F.xxhash64(F.lit(turn), "bucket", "node").alias("by_node"), "component", "node")
    leaders = (rows.groupBy("bucket").agg(F.min(drawn).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("bucket", "leader"))
    return (rows.join(leaders, "bucket").where("component <> leader.component")
            .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct())


def blocks(rows: DataFrame, groups: DataFrame, sketches: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """The documents of every bucket of (bucket, node, n_shingles) with several groups, in blocks of about BLOCK
    shingles, with their full sets.

    A group that fills a block has blocks of its own (``whole``), which need not meet each other. Most
    buckets have one block (``alone``).
    """
    rows = rows.join(groups.hint("shuffle_hash"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    digests = [F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"digest{i}") for i in (0, 1)]
    shares = rows.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("n"), *digests)
    small = F.sum(F.when(F.col("n") < BLOCK, F.col("n")).otherwise(0))
    mixed = (shares.groupBy("bucket").agg(F.count("*").alias("n_groups"), small.alias("n_small"), F.sum("n").alias("n_all"),
                                          *(F.bit_xor(f"digest{i}").alias(f"digest{i}") for i in (0, 1)))
             .where("n_groups > 1"))
    # Documents that are much alike share several buckets. One of those with the same documents will do.
    mixed = mixed.groupBy("digest0", "digest1", "n_groups", "n_small", "n_all").agg(F.min("bucket").alias("bucket"))
    whole = F.col("n") >= BLOCK
    block = F.struct(whole.alias("whole"), F.when(whole, F.col("component")).otherwise(0).alias("component"), F.pmod(
        F.xxhash64("node"), F.ceil(F.when(whole, F.col("n")).otherwise(F.col("n_small")) / BLOCK)).alias("part"))
    unsettled = stored(rows.join(shares.select("bucket", "component", "n"), ["bucket", "component"]).join(mixed, "bucket")
                       .select("bucket", "node", "component", (F.col("n_all") < BLOCK).alias("alone"), block.alias("block")), "unsettled")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    sets = texts_of(unsettled, docs).select(F.col("doc_id").alias("node"), "text").mapInArrow(run, "node long, shingles binary")
    members = stored(sets.join(texts_of(unsettled, sketches).withColumnRenamed("doc_id", "node"), "node"), "members")
    return (unsettled.join(members, "node").groupBy("bucket", "alone", "block")
            .agg(F.collect_list(F.struct("node", "component", "sketch", "shingles")).alias("members")))


def links_across_groups(packed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents from ``blocks`` that share a bucket but no group: all groups that
    any such link joins are joined, by one link fewer than there are groups."""
    share = percent / 100
    least = SLOTS * share - SPREAD * (SLOTS * share * (1 - share)) ** 0.5

    def side(df: DataFrame, name: str) -> list[Column]:
        return [df[f"members.{c}"].alias(f"{c}_{name}") for c in ("node", "component", "sketch", "shingles")]

    alone = packed.where("alone")
    several = stored(packed.where("not alone").select("bucket", "block", "members"), "blocks")  # each is read many times
    other = several.select("bucket", F.col("block").alias("block_b"), *side(several, "b"))
    met = several.select("bucket", "block", *side(several, "a")).join(other, "bucket").where(
        "block <= block_b and not (block.whole and block_b.whole and block.component = block_b.component)")
    met = alone.select(*side(alone, "a"), *side(alone, "b")).union(met.drop("bucket", "block", "block_b"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                (node_a, group_a, sketch_a, sets_a), (node_b, group_b, sketch_b, sets_b) = (
                    (*(batch.column(f"{c}_{x}")[i].values.to_numpy() for c in ("node", "component")),
                     np.frombuffer(b"".join(batch.column(f"sketch_{x}")[i].as_py()), np.uint8).reshape(-1, SLOTS),
                     [np.frombuffer(s, np.uint64) for s in batch.column(f"shingles_{x}")[i].as_py()]) for x in "ab")
                joined = UnionFind()
                for a, sketch in enumerate(sketch_a):
                    alike = np.flatnonzero((np.count_nonzero(sketch == sketch_b, axis=1) >= least) & (group_b != group_a[a]))
                    alike = [b for b in alike.tolist() if joined.find(int(group_b[b])) != joined.find(int(group_a[a]))]
                    for b in (b for b, linked in zip(alike, _linked(sets_a[a], [sets_b[b] for b in alike], percent)) if linked):
                        if joined.find(int(group_b[b])) != joined.find(int(group_a[a])):
                            joined.union(int(group_a[a]), int(group_b[b]))
                            found.append((node_a[a], node_b[b]))
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return met.mapInArrow(run, "a long, b long")


def _linked(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have ``percent`` of the union with ``own`` in common."""
    if not others:
        return np.zeros(0, bool)
    sizes, values = np.array([len(s) for s in others]), np.concatenate(others)
    shared = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
    both = np.add.reduceat(shared.astype(np.int64), np.r_[0, np.cumsum(sizes)[:-1]])
    return 100 * both >= percent * (len(own) + sizes - both)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the candidates whose full sets have ``percent`` of their union in common."""
    texts = stored(texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), docs), "candidate-texts")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", "text_b"):
            left, right = batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()
            texts_here = list(dict.fromkeys([*left, *right]))
            sets = dict(zip(texts_here, shingle_sets(texts_here, shingle)))
            linked = []
            for x, y in zip(left, right):
                x, y = sets[x], sets[y]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def mark_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row per row of ``df``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle``-word runs, A-Z lower-cased, have at least
    ``percent`` percent of their union in common. component_id is the smallest doc_id that links
    lead to; the document that bears it is kept. Texts without words, null ones included, are
    linked with nothing. Rows without an id are kept and have no component. Rows that repeat an id
    are one document, linked to whatever one of them is linked to.
    """
    docs = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    profile = stored(profiles(docs, shingle), "profiles")
    full = profile.where("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("key1", "key2").agg(F.min("doc_id").alias("node")), "set-classes")
    nodes = full.drop("sketch").withColumnRenamed("doc_id", "node").join(classes, ["key1", "key2", "node"], "left_semi")
    rows = stored(shared_buckets(nodes), "shared-buckets")
    pairs = stored(rows.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), "candidates")
    links = stored(confirmed(pairs, docs, shingle, percent), "confirmed-links")
    groups = stored(components(links), "components")

    turn, going = 0, True
    while going:
        turn += 1
        again = stored(pairs_across_groups(rows, groups, turn).join(pairs, ["a", "b"], "left_anti"), "further-candidates")
        more = stored(confirmed(again, docs, shingle, percent), "further-links")
        going = 100 * more.count() > again.count()  # fewer links are left to the comparison of all pairs
        pairs, links = pairs.union(again), links.union(more)
        groups = stored(components(links), "components")

    packed = blocks(rows, groups, full.select("doc_id", "sketch"), docs, shingle)
    across = stored(links_across_groups(packed, percent), "links-across-groups")  # else a task has two Python workers
    groups = stored(components(links.union(across)), "components")

    named = classes.join(groups, "node", "left").select("key1", "key2", F.coalesce("component", "node").alias("component"))
    return (profile.select("doc_id", "n_shingles", "key1", "key2").join(named, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))

"""Removal of lines that many documents share, keeping each in one document.

Lines are compared by a key: the line without ASCII white space at its ends and with A-Z
lower-cased. Only hashes of keys travel, never text. They are range-partitioned and sorted by
hash, document and position; a pass over each sorted run finds the documents where a key first
occurs. A key's documents are dealt into groups, so that a line which a third of all documents
hold is spread over many tasks; the groups' counts are summed afterwards. What comes back for a
document is a bitmap of the lines to keep, from which its text is rebuilt in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proofbox.llm.storage import stored
from proofbox.llm.text import WHITE_SPACE

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Groups that the documents of one key are dealt into.
GROUPS = 64
#: Lines in one word of a bitmap.
WORD_BITS = 63
ALL_KEPT = (1 << WORD_BITS) - 1


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Where to drop lines: (doc_id, text_hash, line) of every line whose key has at least
    ``min_chars`` characters and stands in at least ``min_docs`` documents, other than those of
    the largest doc_id that holds it. ``docs`` has the columns doc_id, text_hash and text."""
    key = F.btrim(F.col("content"), F.lit(WHITE_SPACE))
    found = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", "text_hash", F.posexplode(lines(F.col("text"))).alias("line", "content"))
             .select("doc_id", "text_hash", "line", key.alias("key"))
             .where(F.char_length("key") >= min_chars)
             .withColumn("key", F.translate("key", UPPER, LOWER))
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).alias("part"), "doc_id", "text_hash", "line"))
    found = stored(found, "line-hashes")
    run = Window.partitionBy("h1", "h2", "part").orderBy("doc_id", "text_hash", "line")
    first = (found.select("h1", "h2", "part", "doc_id", "text_hash", "line")
             .repartitionByRange("h1", "h2", "part")
             .withColumn("before", F.lag("doc_id").over(run))
             .where(F.col("before").isNull() | (F.col("before") != F.col("doc_id"))))
    parts = first.groupBy("h1", "h2", "part").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    common = (parts.groupBy("h1", "h2")
              .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"), F.collect_set("part").alias("parts"))
              .where(F.col("n_docs") >= min_docs)
              .select("h1", "h2", "keeper", F.explode("parts").alias("part")))
    return (found.join(common, ["h1", "h2", "part"])
            .where(F.col("doc_id") != F.col("keeper"))
            .select("doc_id", "text_hash", "line"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Per document (doc_id, text_hash) that loses lines: n_dropped and keep_bits, an array of
    longs. Bit i of its word w is 1 if line ``w * 63 + i`` stays. Lines beyond the array stay."""
    words = (dropped.groupBy("doc_id", "text_hash", F.floor(F.col("line") / WORD_BITS).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, line % {WORD_BITS})")).alias("gone")))
    entries = F.sort_array(F.collect_list(F.struct("word", "gone")))
    # Words without a dropped line lie between the entries: fill each gap with all ones.
    dense = F.aggregate(
        "entries", F.expr("cast(array() as array<bigint>)"),
        lambda done, e: F.concat(done, F.array_repeat(F.lit(ALL_KEPT), e["word"] - F.size(done)),
                                 F.array(F.lit(ALL_KEPT).bitwiseXOR(e["gone"]))))
    return (words.groupBy("doc_id", "text_hash")
            .agg(entries.alias("entries"), F.sum(F.bit_count("gone")).alias("n_dropped"))
            .select("doc_id", "text_hash", "n_dropped", dense.alias("keep_bits")))


def drop_shared_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Return all rows of ``df`` with shared lines taken out of ``text``, and the columns n_lines
    (before), n_dropped and keep_bits.

    A document that loses nothing keeps its text, null included, and has null keep_bits. Rows
    without an id stay as they are. Rows that repeat an id count as one document, and identical
    ones lose the same lines. Columns already named as the added ones are replaced.
    """
    added = ("n_lines", "n_dropped", "keep_bits")
    kept = [c for c in df.columns if c not in added]
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    docs = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(content).alias("text_hash"),
                     F.col(f"`{text}`").alias("text"))
    bitmaps = keep_bitmaps(shared_lines(docs, min_chars, min_docs))
    bitmaps = bitmaps.select(F.struct("doc_id", "text_hash").alias("__document"), "n_dropped", "keep_bits")
    own = df.select(*(F.col(f"`{c}`") for c in kept),
                    F.struct(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(content).alias("text_hash")).alias("__document"))
    joined = own.join(bitmaps.hint("shuffle_hash"), "__document", "left")

    def stays(line: Column, i: Column) -> Column:
        word = F.floor(i / WORD_BITS).cast("int")
        return (word >= F.size("keep_bits")) | (F.getbit(F.get("keep_bits", word), i % WORD_BITS) == 1)

    rebuilt = F.when(F.col("keep_bits").isNull(), F.col(f"`{text}`")).otherwise(
        F.array_join(F.filter(lines(F.col(f"`{text}`")), stays), "\n"))
    return joined.select(
        *((rebuilt.alias(c) if c == text else F.col(f"`{c}`")) for c in kept),
        F.size(lines(F.col(f"`{text}`"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep_bits")

"""Exact deduplication that a hot text cannot slow down.

Texts are equal when identical after each run of ASCII white space has become one space. Copies
are combined in three steps, each comparing the full text beside its digest: within each task
while it reads, then within salted digest groups, then among the salts' winners. However many
copies a text has, no task sees more than one row for each salt or task before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.llm.storage import stored

SALTS = 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def mark_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``df``: doc_id, keep_id (smallest id among equal texts), group_size,
    kept and text_sha256 (of the normalised text).

    A null text equals an empty one. Null ids are never chosen while a copy has an id; a group
    without any id has a null keep_id and keeps all its rows. Of rows that repeat the chosen id with
    the same text, all are kept. ``digest`` may be weaker than SHA-256: texts that share a digest
    are told apart by their content.
    """
    read = df.select(F.col(f"`{doc_id}`").alias("doc_id"), normalised(F.col(f"`{text}`")).alias("content"))
    salted = (read.select(digest(F.col("content")).alias("digest"), "content", "doc_id",
                          F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
              .groupBy("digest", "salt", "content")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (salted.groupBy("digest", "content")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = stored(groups.select(sha256(F.col("content")).alias("text_sha256"),
                                  "keep_id", "group_size"), "copy-groups")
    members = read.select("doc_id", sha256(F.col("content")).alias("text_sha256"))
    return (members.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    "text_sha256"))

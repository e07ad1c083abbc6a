"""From raw documents to packed training sequences.

``run`` takes the documents of a data folder through STAGES in order. Each stage gets what the one
before it kept, written as Parquet to the session's shared folder; every stage but the last returns
documents with the columns that it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm import bpe, fertility, line_dedup, near_dedup, packing, queries, toxicity
from proofbox.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic; all, where the labels cannot tell these apart."""
    model = queries.toxicity_model(spark, data_dir)
    if not model.curve.any():
        return docs
    scored = toxicity.score(docs, model)
    return scored.where("toxicity < 0.5").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the tokeniser's bands for their language."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang")
    return fertility.judge(rows, queries.vocabulary("piece_bpe_32k.model")).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that others repeat."""
    return (line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, on shingles of five words, and all without an id."""
    verdicts = near_dedup.mark_near_duplicates(docs.select("doc_id", "text"))
    kept = verdicts.where("kept").select("doc_id").distinct().hint("shuffle_hash")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the tokens of each document stand in the training sequences."""
    return packing.pack(bpe.count_tokens(docs.select("doc_id", "text"), queries.vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

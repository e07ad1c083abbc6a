"""The operators applied to the tables of a data folder, with the parameters of production runs.

Every function takes the session and the folder and returns a row for each document or page, or
for each piece of one. Vocabulary files are read from the folder that the environment variable
TOKENIZER_DIR names; every executor needs it too.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proofbox.llm import centroids as centroid_clusters
from proofbox.llm import (alignment, bpe, exact_dedup, fertility, line_dedup, near_dedup, packing, sharding,
                          token_files, top_products, toxicity, warc)
from proofbox.session import new_work_dir

END_ID = 2
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table. Texts can be long, so Python workers get at most 1,000 at a time
    unless the session asks for another number than Spark's default."""
    if spark.conf.get(ROWS_AT_ONCE) == "10000":
        spark.conf.set(ROWS_AT_ONCE, "1000")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack(bpe.count_tokens(documents(spark, data_dir).select("doc_id", "text"), vocabulary()))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of what stays, for each document."""
    out = line_dedup.drop_shared_lines(documents(spark, data_dir).select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"), "keep_bits")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it: size, digest, and whether it refers to another."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return warc.archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, on shingles of four words."""
    return near_dedup.mark_near_duplicates(documents(spark, data_dir).select("doc_id", "text"), shingle=4)


def fold(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Trained on the labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(fold() != 0)
    texts = documents(spark, data_dir).select("doc_id", "text")
    return toxicity.fit(texts.join(labels.hint("shuffle_hash"), "doc_id").select("text", "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for each document."""
    scored = toxicity.score(documents(spark, data_dir).select("doc_id", "text"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"),
                         "mean_evidence", "strongest_evidence")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ids = bpe.encode(documents(spark, data_dir).select("doc_id", "text"), vocabulary())
    out = bpe.decode(ids, vocabulary())
    return out.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      _sha256("decoded").alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as read back from the token files: its place, length and checksum."""
    folder = new_work_dir(spark, "token-files")
    files = token_files.write_files(documents(spark, data_dir), folder, vocabulary(), END_ID)
    return token_files.read_documents(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """The shard and slot of each document; shards differ by one document at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                             F.crc32(text).alias("text_crc32"))
    return (sharding.assign_shards(rows, "doc_id", n_shards)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, tokeniser measures and the verdict for each document."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    return fertility.judge(docs, vocabulary("piece_bpe_32k.model")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "token_entropy")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays for each document, and how many there are."""
    return exact_dedup.mark_copies(documents(spark, data_dir).select("doc_id", "text"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, its squared distance to the centroid, and the sums of these."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    members, centroids = centroid_clusters.cluster_vectors(vectors)
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    of_clusters = spark.createDataFrame(
        [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(of_clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product with each twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products.top_products(vectors, F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies stand for each other, for each document."""
    return alignment.link_quality(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))

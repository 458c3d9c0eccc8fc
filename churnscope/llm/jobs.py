"""Ready-to-run corpus jobs: each takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import storage
from churnscope.llm import exact_dedup, licences, minhash, mixing, neighbours, packing, quality, simhash, toxicity
from churnscope.llm.labelled import hash_fold
from churnscope.llm.text import word_count


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for the case of A-Z; the largest id stays."""
    groups = exact_dedup.duplicate_groups(table(spark, data_dir, "documents"), keep="largest")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    sized = storage.write_table(documents, storage.new_run_dir(spark, "document_sizes"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle fingerprints are linked within 2 bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, radius=2)


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their distinct 2-word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (hash_fold(4) == 2).alias("held_out"))
    labels = table(spark, data_dir, "labels").filter(hash_fold(4) != 2)
    return quality.score_documents(documents, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (hash_fold(5) == 0).alias("held_out"))
    labels = table(spark, data_dir, "labels").filter(hash_fold(5) != 0)
    return toxicity.score_documents(documents, labels)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice."""
    return licences.find_notices(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth id, among all embeddings."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, count=10)

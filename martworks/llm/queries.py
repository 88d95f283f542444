"""Queries that run each operator on a full table with production settings, returning digests for large outputs."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2, size

from martworks.llm import byte_bpe
from martworks.llm.exact_dedup import find_duplicate_groups
from martworks.llm.html_templates import extract_main_text
from martworks.llm.mixing import Mix, plan_mix
from martworks.llm.near_dedup import cluster_near_duplicates
from martworks.llm.prefix_forest import nearest_neighbours
from martworks.llm.substring_dedup import remove_repeated_passages
from martworks.llm.suffix_dedup import remove_repeated_bytes
from martworks.llm.toxicity import ToxicityModel, fit_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_bpe.Vocabulary:
    """Load the BPE ranks from ``RANK_FILE`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def held_out() -> Column:
    """Return a predicate for the third of document ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels").where(~held_out()),
    )


def plan_rotating_mix(docs: DataFrame) -> Mix:
    """Plan a mix with the word count of ``docs``, source weights cycling 1, 2, 3 by rank, and at most three epochs."""
    return plan_mix(docs, col("source_rank") % 3 + 1, share=1.0, max_epochs=3)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using bags of five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and return word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), count=20)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    vocabulary = load_multilingual_vocabulary()
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "token_ids")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scored = train_toxicity_model(spark, data_dir).with_scores(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that repeat anywhere in the corpus, and return counts and a digest of the rest."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    return plan_rotating_mix(read_table(spark, data_dir, "documents")).report()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))

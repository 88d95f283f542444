"""Build a mixed, tokenised training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from martworks.cli import main
from martworks.llm import byte_bpe
from martworks.llm.exact_dedup import drop_copies
from martworks.llm.near_dedup import drop_near_copies
from martworks.llm.queries import (
    TOXICITY_THRESHOLD,
    load_multilingual_vocabulary,
    read_table,
    plan_rotating_mix,
    train_toxicity_model,
)
from martworks.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents. Keeps null or empty texts and duplicates."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts with no words form one cluster; null ids are kept."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each distinct, non-empty document up to three times into shuffled shards. Null counts as a source."""
    return plan_rotating_mix(docs).rows()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and a round-trip check for every row, including duplicates. Null text has no token ids."""
    encoded = byte_bpe.encode_and_verify(
        docs.select("doc_id", "source", "text"), load_multilingual_vocabulary()
    )
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, *, tables: str, output: str) -> None:
    """Run the pipeline on a directory of tables and write the token ids to a new Parquet directory."""
    run(spark, tables).write.parquet(output)


if __name__ == "__main__":
    main(commands={"build": build}, program="corpus_pipeline.py")

"""CLI commands for the corpus operators. Each reads Parquet and writes a new Parquet folder."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, create_map, lit

from martworks.cli import main
from martworks.llm import (
    byte_bpe,
    chat_windows,
    exact_dedup,
    html_templates,
    mixing,
    near_dedup,
    prefix_forest,
)
from martworks.llm.near_dedup import SimilarityConfig
from martworks.llm.prefix_forest import ForestConfig
from martworks.llm.queries import TOXICITY_THRESHOLD
from martworks.llm.substring_dedup import remove_repeated_passages
from martworks.llm.suffix_dedup import remove_repeated_bytes
from martworks.llm.toxicity import fit_toxicity


def extract_text(spark: SparkSession, *, pages: str, output: str) -> None:
    """Extract the main text from each HTML page."""
    html_templates.extract_main_text(spark.read.parquet(pages)).write.parquet(output)


def drop_toxic(
    spark: SparkSession,
    *,
    documents: str,
    labels: str,
    output: str,
    threshold: float = TOXICITY_THRESHOLD,
) -> None:
    """Train a toxicity classifier on the labelled documents and keep documents that score below the threshold."""
    docs = spark.read.parquet(documents)
    fit_toxicity(docs, spark.read.parquet(labels)).drop_toxic(
        docs, threshold
    ).write.parquet(output)


def drop_copies(spark: SparkSession, *, documents: str, output: str) -> None:
    """Remove exact duplicates, keeping one document per distinct text."""
    exact_dedup.drop_copies(spark.read.parquet(documents)).write.parquet(output)


def drop_near_copies(
    spark: SparkSession, *, documents: str, output: str, likeness: SimilarityConfig
) -> None:
    """Remove near-duplicates, keeping one document per cluster."""
    near_dedup.drop_near_copies(spark.read.parquet(documents), likeness).write.parquet(
        output
    )


def cut_repeated_words(
    spark: SparkSession, *, documents: str, output: str, window: int = 50
) -> None:
    """Remove passages that also appear in a document with a smaller id."""
    remove_repeated_passages(spark.read.parquet(documents), window).write.parquet(
        output
    )


def cut_repeated_bytes(
    spark: SparkSession, *, documents: str, output: str, length: int = 400
) -> None:
    """Remove every occurrence of long byte sequences that appear more than once."""
    remove_repeated_bytes(spark.read.parquet(documents), length).write.parquet(output)


def mix(
    spark: SparkSession,
    *,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    seed: int = 0,
) -> None:
    """Mix sources according to a JSON object of weights and write shuffled shards."""
    weight = create_map(
        *(lit(part) for entry in json.loads(weights).items() for part in entry)
    )[col("source")]
    mixing.plan_mix(
        spark.read.parquet(documents), weight, share, seed=seed
    ).rows().write.parquet(output)


def tokenise(
    spark: SparkSession, *, documents: str, rank_file: str, output: str
) -> None:
    """Replace each document's text with its token ids."""
    encoded = byte_bpe.encode(
        spark.read.parquet(documents), byte_bpe.Vocabulary.read(rank_file)
    )
    encoded.drop("text").write.parquet(output)


def format_chats(
    spark: SparkSession,
    *,
    turns: str,
    output: str,
    budget: int = 1024,
    history: int = 256,
) -> None:
    """Pack conversations into training windows with loss masks."""
    chat_windows.format_windows(
        spark.read.parquet(turns), budget, history
    ).write.parquet(output)


def neighbours(
    spark: SparkSession,
    *,
    vectors: str,
    queries: str,
    count: int,
    output: str,
    shape: ForestConfig,
) -> None:
    """Find each query's nearest neighbours by inner product."""
    results = prefix_forest.nearest_neighbours(
        spark.read.parquet(vectors), spark.read.parquet(queries), count, shape
    )
    results.write.parquet(output)


COMMANDS = {
    "extract-text": extract_text,
    "drop-toxic": drop_toxic,
    "drop-copies": drop_copies,
    "drop-near-copies": drop_near_copies,
    "cut-repeated-words": cut_repeated_words,
    "cut-repeated-bytes": cut_repeated_bytes,
    "mix": mix,
    "tokenise": tokenise,
    "format-chats": format_chats,
    "neighbours": neighbours,
}

if __name__ == "__main__":
    main(commands=COMMANDS, program="martworks.llm")

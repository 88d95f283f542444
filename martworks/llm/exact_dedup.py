"""Exact deduplication with two-pass Bloom filtering, using only built-in DataFrame functions.

The first pass hashes every text and builds a filter of candidate duplicate hashes. The second probes it:
matching rows are grouped by their full SHA-256, and all other rows pass through without a shuffle.

Texts are duplicates if they are identical after ASCII lowercasing. Null text is treated as empty. The
largest ``doc_id`` in each group is kept, and non-null ids take precedence over null.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sha2, translate

from martworks.llm.bloom import BloomFilter
from martworks.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_join_keys,
    keep_representatives,
    text_or_empty,
)
from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Identical input rows each count toward ``group_size`` and produce identical output rows.
    """
    grouped, unique = _split_duplicate_candidates(docs)
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    return grouped.unionByName(singletons).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, preserving all columns."""
    grouped, _ = _split_duplicate_candidates(docs)
    return keep_representatives(
        docs,
        materialize(grouped.where("group_size > 1").select(*DOC_KEY_COLUMNS, "kept")),
    )


def _split_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split hashed rows into duplicate candidates, with their group statistics, and rows known to be unique."""
    digest = sha2(translate(text_or_empty(), ascii_uppercase, ascii_lowercase), 256)
    hashes = materialize(
        docs.select("doc_id", *doc_join_keys(), digest.alias("text_sha256"))
    )
    candidates, unique = BloomFilter.of_repeats(hashes, "text_sha256").split(
        hashes, "text_sha256"
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return (
        lookup(candidates, groups, ["text_sha256"]).withColumn(
            "kept", expr("doc_id <=> keep_id")
        ),
        unique,
    )

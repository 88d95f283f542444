"""Helpers for joining findings back to their documents without shuffling unaffected documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from martworks.llm.bloom import BloomFilter
from martworks.operators.joins import lookup

DOC_KEY_COLUMNS = ("doc", "version")
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def doc_join_keys() -> list[Column]:
    """Return non-null join keys that distinguish different texts with the same id. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.hash(text_or_empty()).alias("version")]


def utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``DOC_KEY_COLUMNS``, and ``text`` cast to binary."""
    return docs.select(
        col("doc_id").cast("long"),
        *doc_join_keys(),
        text_or_empty().cast("binary").alias("text"),
    )


def join_findings(df: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Run a ``left`` or ``inner`` join on ``DOC_KEY_COLUMNS``, shuffling only rows that may match a finding."""
    candidates, unmatched = BloomFilter.of(findings, "doc").split(df, "doc")
    joined = lookup(candidates, findings, DOC_KEY_COLUMNS, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def keep_representatives(docs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Drop ``group_members`` whose ``kept`` flag is false from ``docs``, and deduplicate the kept ones by key."""
    keyed_docs = docs.select(struct("*").alias("row"), *doc_join_keys())
    candidates, unmatched = BloomFilter.of(group_members, "doc").split(
        keyed_docs, "doc"
    )
    retained = candidates.join(
        group_members.where("NOT kept"), list(DOC_KEY_COLUMNS), "left_anti"
    )
    deduped = retained.groupBy(*DOC_KEY_COLUMNS).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduped.select("row.*").union(unmatched.select("row.*"))

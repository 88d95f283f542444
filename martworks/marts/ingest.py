"""Ingest raw text files into typed tables so downstream jobs do not have to parse them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.rows import union_with_label
from martworks.sources.delimited import read_input
from martworks.sources.files import require_no_path_overlap
from martworks.sources.table import Table


def ingest(spark: SparkSession, *, name: str, source: str, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with all rows of the text input ``name`` and return the stored rows."""
    require_no_path_overlap(spark, output, [source])
    table = Table(spark, output)
    table.replace(read_input(spark, name, source))
    return table.read()


def ingest_name_lookups(
    spark: SparkSession, *, cities: str, products: str, output: str
) -> DataFrame:
    """Overwrite the ``cities`` and ``products`` tables under ``output`` and return the union of their rows."""
    sources = {"cities": cities, "products": products}
    for name in sources:
        require_no_path_overlap(spark, f"{output}/{name}", sources.values())
    tables = {
        name: ingest(spark, name=name, source=path, output=f"{output}/{name}")
        for name, path in sources.items()
    }
    return union_with_label(
        "lookup",
        {
            name: df.toDF("name", "id").select("id", "name")
            for name, df in tables.items()
        },
    )

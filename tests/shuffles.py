"""Test helpers for inspecting Spark shuffles, file scans and writes."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession


def shuffled_rows(result: DataFrame) -> int:
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    result.collect()
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return round(
        sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))
    )


def spy_on_writes(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[DataFrame], Any]
) -> list[Any]:
    """Return a list that records ``callback(df)`` for each DataFrame subsequently written as Parquet."""
    results = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        results.append(callback(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return results


def spy_on_scans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[str], int]:
    """Record file scans in subsequent writes and collects, and return a function that counts them by path substring."""
    scans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def record_scans(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        relations = [
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName() == "LogicalRelation"
        ]
        scans.extend(" ".join(leaf.relation().inputFiles()) for leaf in relations)

    def collect_spy(df: DataFrame) -> list[Row]:
        record_scans(df)
        return original_collect(df)

    spy_on_writes(monkeypatch, record_scans)
    monkeypatch.setattr(df_class, "collect", collect_spy)
    return lambda path: sum(path in files for files in scans)

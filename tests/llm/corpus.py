"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df
from tests.comparing import planned

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "bits block count doc host kept key mask node place position rank row score shard size start token_ids tokens "
    "toxic version word"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstuéж", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, list(rows)))


def edge_case_documents() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null ids, a duplicate row and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, prose(30_000, 9004)),
        (9005, "x" * 20_000),
        (9006, prose(90, 9006)),
        (9006, prose(90, 9006)),
        (9007, prose(90, 9007)),
        (9007, prose(70, 9008)),
        (-9009, "nul\x00 no\xa0break 😀"),
        (None, prose(90, 9010)),
        (None, prose(90, 9007)),
    ]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not [
        operator
        for operator in ("EvalPython", "InPandas", "InArrow")
        if operator in planned(result)
    ]

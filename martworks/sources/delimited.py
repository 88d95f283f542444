"""Delimited text I/O for batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martworks.functions.parsing import parse_sql
from martworks.sources.files import Location
from martworks.sources.schemas import SEMICOLON, TAB, TEXT_INPUTS, Layout

# Quotes are escaped by doubling and backslashes are literal. Whitespace is preserved because stages match on names.
CSV_DIALECT = {
    "sep": SEMICOLON,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
EXPORT_FILE = "part-00000.csv"


def typed(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Select the layout's columns by name and parse string columns to their declared types."""
    source_types = dict(raw_df.dtypes)
    return raw_df.selectExpr(
        *(
            (
                f"{parse_sql(name, data_type)} AS {name}"
                if source_types.get(name) == "string"
                else name
            )
            for name, data_type in layout.columns.items()
        )
    )


def tsv_fields_sql(layout: Layout) -> list[str]:
    """Return SQL expressions that split the TSV line in column ``value`` into the layout's fields."""
    return [
        f"get(split(value, '{TAB}'), {position}) AS {name}"
        for position, name in enumerate(layout.columns)
    ]


def read_headerless(
    reader: DataFrameReader | DataStreamReader, path: str, layout: Layout
) -> DataFrame:
    """Read a headerless file or directory with ``spark.read`` or ``spark.readStream``, mapping fields by position.

    Missing fields are null and extra fields are ignored.
    """
    if layout.separator == TAB:
        # The CSV reader would skip a line of empty fields as blank.
        raw_df = reader.text(path).selectExpr(*tsv_fields_sql(layout))
    else:
        schema = ", ".join(f"{name} string" for name in layout.columns)
        # Set lineSep explicitly: auto-detection uses the first line break, even one inside a quoted field.
        multiline_options = (
            {"multiLine": True, "lineSep": "\n"} if layout.has_names else {}
        )
        raw_df = reader.csv(path, schema=schema, **multiline_options, **CSV_DIALECT)
    return typed(raw_df, layout)


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one of the six text inputs."""
    return read_headerless(spark.read, path, TEXT_INPUTS[name])


def read_headered(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a semicolon-delimited file with a header row, matching columns by name."""
    return typed(
        spark.read.csv(path, header=True, multiLine=layout.has_names, **CSV_DIALECT),
        layout,
    )


def export_csv(
    df: DataFrame, output_dir: str, sort_cols: Sequence[Column | str]
) -> None:
    """Write one sorted, semicolon-delimited file with a header to ``output_dir``, replacing any previous export.

    A single task writes the file, so this is intended for aggregated results. It is published by renaming,
    so readers never see a partial file. Raises ``ValueError`` if the directory contains other data, which
    is left intact.
    """
    target = Location(df.sparkSession, output_dir)
    unexpected_names = [
        name
        for name in target.names()
        if name != EXPORT_FILE and not name.startswith(("_", "."))
    ]
    if unexpected_names:
        raise ValueError(
            f"{output_dir} holds {unexpected_names[0]}, which is not part of an earlier export"
        )

    staging = target / f"_staging-{uuid4().hex}"
    try:
        df.repartition(1).sortWithinPartitions(*sort_cols).write.csv(
            staging.uri, header=True, **CSV_DIALECT
        )
        (staging / staging.last_name("part-*")).move_to(
            target / EXPORT_FILE, overwrite=True
        )
    finally:
        staging.discard()

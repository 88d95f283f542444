"""Register existing files in the Spark catalog as external tables and views."""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession

from martworks.functions.parsing import parse_sql
from martworks.session import run_concurrently
from martworks.sources.delimited import tsv_fields_sql
from martworks.sources.files import Location, require_no_path_overlap
from martworks.sources.schemas import Layout
from martworks.sources.table import FILE_NAME_SQL, Table


def qualified(*parts: str) -> str:
    """Build a qualified SQL identifier with each part quoted in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal, since the catalog resolves relative paths against its warehouse."""
    return (
        "'"
        + Location(spark, path).canonical().replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _require_matching_location(
    spark: SparkSession, object_type: str, name: str, path: str
) -> None:
    (catalog_uri,) = [
        row[1]
        for row in spark.sql(f"DESCRIBE {object_type} {name}").collect()
        if row[0] == "Location"
    ]
    # The catalog percent-encodes only some locations, so check both the raw and decoded forms.
    candidate_uris = {
        Location(spark, uri).canonical() for uri in (catalog_uri, unquote(catalog_uri))
    }
    if Location(spark, path).canonical() not in candidate_uris:
        raise ValueError(f"{name} already exists at {catalog_uri}, not at {path}")


def register_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database at ``location`` idempotently. Raise ``ValueError`` if it already exists elsewhere."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified(name)} LOCATION {_location(spark, location)}"
    )
    _require_matching_location(spark, "DATABASE", qualified(name), location)


def register_tsv_table(
    spark: SparkSession, database: str, name: str, layout: Layout, path: str
) -> str:
    """Register a directory of headerless TSV files and return the qualified view name.

    ``<name>_lines`` is an external table of raw lines, and ``<name>`` is a view that parses the fields
    by the same rules as every other reader. Dropping either does not delete the files.
    """
    lines_table = qualified(database, f"{name}_lines")
    view = qualified(database, name)
    location = _location(spark, path)
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {lines_table} (value STRING) USING text LOCATION {location}"
    )
    _require_matching_location(spark, "TABLE EXTENDED", lines_table, path)
    spark.catalog.refreshTable(lines_table)

    fields = ", ".join(tsv_fields_sql(layout))
    columns = ", ".join(
        f"{parse_sql(field, data_type)} AS {field}"
        for field, data_type in layout.columns.items()
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM (SELECT {fields} FROM {lines_table})"
    )
    return view


def register_stored_tables(
    spark: SparkSession, *, tables: str, database: str, location: str
) -> list[str]:
    """Register each stored table in a directory (star schema, Data Vault or streaming output) under its own name.

    The database is created at ``location``. ``<name>_files`` is an external table over all files ever
    written, and ``<name>`` is a view that scans only the files in the current commit. Register again after
    a load to refresh the views. Dropping either does not delete the files. Returns the qualified view names.
    """
    # Dropping a database deletes its directory, which must therefore not overlap the table data.
    require_no_path_overlap(spark, location, [tables])
    register_database(spark, database, location)
    root = Location(spark, tables)
    names = [name for name in root.names() if not name.startswith(("_", "."))]
    stored_tables = {
        name: table
        for name in names
        if (table := Table(spark, (root / name).uri)).exists
    }

    def register_table(name: str) -> str:
        files_table = qualified(database, f"{name}_files")
        view = qualified(database, name)
        path = (root / name).uri
        columns = ", ".join(
            f"{qualified(field.name)} {field.dataType.simpleString()}"
            for field in stored_tables[name].schema
        )
        source = f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_location(spark, path)}"
        spark.sql(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {files_table} ({columns}) {source}"
        )
        _require_matching_location(spark, "TABLE EXTENDED", files_table, path)
        spark.catalog.refreshTable(files_table)
        active_files = (
            ", ".join(f"'{file}'" for file in stored_tables[name].files()) or "NULL"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {files_table} WHERE {FILE_NAME_SQL} IN ({active_files})"
        )
        return view

    return run_concurrently(
        spark, [partial(register_table, name) for name in stored_tables]
    )

"""Publish a mart as a single semicolon-delimited CSV with a header, plus a build metadata file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from martworks.sources.delimited import EXPORT_FILE, export_csv, read_headered
from martworks.sources.files import Location
from martworks.sources.schemas import Layout

Parameters = Mapping[str, str | None]


class Mart:
    """A data mart stored in ``folder``, which may not have been published yet."""

    def __init__(self, spark: SparkSession, folder: str, layout: Layout):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self._file = Location(spark, folder) / EXPORT_FILE
        self._receipt_file = Location(spark, folder) / "_receipt.json"

    def read(self) -> DataFrame:
        """Read the published rows, matching columns to the schema by header name."""
        return read_headered(self.spark, self.folder, self.layout)

    def build_id(self) -> str | None:
        """Return the unique build ID, which downstream marts use to detect changes."""
        return self._receipt().get("build_id")

    def was_made_with(self, parameters: Parameters) -> bool:
        """Return whether the mart is complete and was published with exactly these parameters."""
        metadata = self._receipt()
        return (
            metadata.get("parameters") == parameters
            and metadata["bytes"] == self._file.size()
        )

    def publish(
        self, df: DataFrame, order_by: Sequence[Column | str], parameters: Parameters
    ) -> None:
        """Overwrite the mart. Metadata is cleared first and written last, so it never describes another build."""
        if self._receipt_file.exists():
            self._receipt_file.write_json({}, overwrite=True)
        export_csv(df.select(*self.layout.columns), self.folder, order_by)
        metadata = {
            "build_id": uuid4().hex,
            "parameters": dict(parameters),
            "bytes": self._file.size(),
        }
        self._receipt_file.write_json(metadata, overwrite=True)

    def _receipt(self) -> dict:
        return self._receipt_file.read_json() if self._receipt_file.exists() else {}

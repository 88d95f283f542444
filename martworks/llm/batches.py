"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Intermediate arrays are many times larger than the input text and should still fit in the CPU cache.
SLICE_BYTES = 1 << 18


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to ``BATCH_BYTES`` unless already configured, and return ``df`` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df


def iter_slices(
    batch: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield consecutive slices of ``SLICE_BYTES`` on average. Rows are never split."""
    num_slices = min(len(batch), batch.nbytes // SLICE_BYTES + 1)
    for start, stop in pairwise(
        np.linspace(0, len(batch), num_slices + 1).round().astype(int)
    ):
        yield batch.slice(start, stop - start)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow slice of ``df`` and build a DataFrame from the returned columns."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.RecordBatch.from_pydict(func(batch_slice), output_schema)

    return with_arrow_batch_limit(df).mapInArrow(process_batches, schema)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )

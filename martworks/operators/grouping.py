"""Aggregation over high-cardinality keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from martworks.operators.ordered import transform_by_key_size
from martworks.session import is_small


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(agg_exprs)`` with a bounded number of keys per task. Null keys are kept.

    Spark sizes tasks by compressed bytes. Narrow rows take far more space in a hash table, so a plain
    ``groupBy`` can give one task millions of keys. Hot keys are still partially aggregated before the shuffle.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*agg_exprs)

    return (
        aggregate(df)
        if is_small(df)
        else transform_by_key_size(df, keys, aggregate, aggregate)
    )

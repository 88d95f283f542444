"""Subtotals over named grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, lit, max_by, when


def with_subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate the measures for each named grouping set and the grand ``total``, with the name in ``level``.

    Columns outside a level's grouping set are null. Unlike ``rollup``, this returns a total even for empty input.
    """
    grouping_sets = {**levels, "total": []}
    columns = list(
        dict.fromkeys(name for grouping_set in levels.values() for name in grouping_set)
    )

    def get_grouping_id(grouping_set: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in grouping_set
        )

    level = coalesce(
        *(
            when(grouping_id() == get_grouping_id(grouping_set), name)
            for name, grouping_set in grouping_sets.items()
        )
    )
    grouped = df.groupingSets(list(grouping_sets.values()), *columns).agg(
        level.alias("level"), *measures
    )
    # The fallback total needs no scan and is used only if the input is empty.
    fallback_total = df.limit(0).agg(lit("total").alias("level"), *measures)
    measure_names = fallback_total.columns[1:]
    combined = grouped.withColumn("_rank", lit(1)).unionByName(
        fallback_total.withColumn("_rank", lit(0)), True
    )
    return combined.groupBy("level", *columns).agg(
        *(max_by(name, "_rank").alias(name) for name in measure_names)
    )

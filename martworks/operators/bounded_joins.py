"""Lookups between stored tables, in tasks that grow in number and not in size.

Spark plans a join by compressed bytes. A stored table packs a row into a few of them, so one with millions of
rows can pass for small and be broadcast, and every task then holds all of it. Here the rows are counted instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from martworks.operators.joins import lookup
from martworks.operators.ordered import estimate_large_keys_and_tasks, get_rows_per_task

# A task may probe several broadcast tables, so limit each to this fraction of the per-task row budget.
_BROADCAST_SHARE = 1 / 8
_SALT, _SALT_CNT = "_salt", "_salt_cnt"


def bounded_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Run a ``left`` or ``inner`` ``lookup`` with a bounded number of rows from each side per task.

    Hot keys are salted by ``row_id``, and their ``lookup_df`` rows are replicated for every salt value.
    If the join inputs are expensive to compute, pass their two source DataFrames as ``sized_by`` to sample
    and count those instead.
    """
    left_source, right_source = sized_by or (df, lookup_df)
    lookup_row_cnt = right_source.count()
    broadcast_limit = get_rows_per_task(df.sparkSession) * _BROADCAST_SHARE
    if lookup_row_cnt <= broadcast_limit:
        can_broadcast_either = how == "inner" and left_source.count() <= broadcast_limit
        return lookup(
            df, lookup_df if can_broadcast_either else broadcast(lookup_df), [key], how
        )

    columns = [*df.columns, *(name for name in lookup_df.columns if name != key)]
    hot_keys, task_cnt = estimate_large_keys_and_tasks(
        left_source.select(key), lookup_row_cnt
    )
    keys = [key]
    if hot_keys is not None:
        # Cast first so that equal keys of different types have the same hash.
        is_hot = xxhash64(col(key).try_cast(df.schema[key].dataType)) == col(
            hot_keys.columns[0]
        )
        salt_lookup = broadcast(hot_keys.withColumn(_SALT_CNT, lit(task_cnt)))
        salt_cnt = coalesce(_SALT_CNT, lit(1))
        salt = pmod(F.hash(row_id), salt_cnt)
        all_salts = explode(sequence(lit(0), salt_cnt - 1))
        df = df.join(salt_lookup, is_hot, "left").select(*df.columns, salt.alias(_SALT))
        lookup_df = lookup_df.join(salt_lookup, is_hot, "left").select(
            *lookup_df.columns, all_salts.alias(_SALT)
        )
        keys.append(_SALT)
    return (
        df.repartition(task_cnt, *keys)
        .join(lookup_df.repartition(task_cnt, *keys).hint("merge"), keys, how)
        .select(columns)
    )

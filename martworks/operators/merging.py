"""Operators for merging a batch into a stored table.

Only the keys in a batch are re-aggregated, and only the files that contain a changed row are rewritten.
Every merge is idempotent: replaying a batch at any later time writes no data. If a ``batch`` name is
given and the table has just committed that batch, the table is not read at all, which lets an
interrupted job resume where it left off.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
    xxhash64,
)

from martworks.functions.times import epoch_micros
from martworks.operators.history import (
    IS_NEW,
    IS_VERSION,
    VALID_FROM,
    VALID_TO,
    build_changes_and_history,
)
from martworks.operators.joins import semi_join, anti_join
from martworks.operators.rows import filter_not_null, get_latest_per_key, union_all
from martworks.operators.sieve import split_by_candidate_keys
from martworks.session import is_small
from martworks.sources.schemas import CHANGE_ORDER
from martworks.sources.scratch import materialized
from martworks.sources.table import FILE_NAME_SQL, Table

_MAX_RANGES = 32
# Log-scale bucketing bounds the bucket count. Keys in one bucket differ by at most about 0.025%.
_BUCKETS_PER_LOG_UNIT = 4096


def build_key_range_filter(changes: DataFrame, key: str) -> Column:
    """Build a predicate that matches every non-null ``key`` in a batch and can be pushed down to Parquet.

    The predicate consists of a few ranges that exclude the widest gaps, so a late-arriving row only adds its own range.
    The key must be an ID or a timestamp.
    """
    return _build_range_predicate(_collect_bucket_stats(changes, [key]), changes, key)


def _is_timestamp_column(df: DataFrame, key: str) -> bool:
    return dict(df.dtypes)[key] == "timestamp_ntz"


def _collect_bucket_stats(changes: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect the min, max and approximate ``key_cnt`` per bucket of the first key column, in ascending order."""
    numeric_key = (
        epoch_micros(keys[0])
        if _is_timestamp_column(changes, keys[0])
        else col(keys[0])
    )
    bucket = floor(
        signum(numeric_key)
        * log1p(F.abs(numeric_key.cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )
    key_cnt = approx_count_distinct(xxhash64(*keys), rsd=0.15).alias("key_cnt")
    bucket_stats = (
        filter_not_null(changes, keys[0])
        .groupBy(bucket.alias("band"))
        .agg(F.min(numeric_key), F.max(numeric_key), key_cnt)
    )
    return sorted(bucket_stats.drop("band").collect())


def _build_range_predicate(
    bucket_stats: Sequence[Row], changes: DataFrame, key: str
) -> Column:
    if not bucket_stats:
        return lit(False)
    split_indices = sorted(
        range(1, len(bucket_stats)),
        key=lambda i: bucket_stats[i - 1][1] - bucket_stats[i][0],
    )[: _MAX_RANGES - 1]
    literal = (
        "TIMESTAMP_NTZ '1970-01-01' + {}L * INTERVAL '0.000001' SECOND"
        if _is_timestamp_column(changes, key)
        else "{}L"
    )
    range_template = f"`{key}` >= {literal} AND `{key}` <= {literal}"
    index_ranges = pairwise([0, *sorted(split_indices), len(bucket_stats)])
    return expr(
        " OR ".join(
            range_template.format(bucket_stats[start][0], bucket_stats[end - 1][1])
            for start, end in index_ranges
        )
    )


def prefilter_by_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``target`` to a superset of the batch's keys without shuffling it. A small target is returned as is."""
    return (
        target
        if is_small(target)
        else _get_candidate_rows(
            target, changes.select(*keys), _collect_bucket_stats(changes, keys)
        )
    )


def _get_candidate_rows(
    target: DataFrame, keys: DataFrame, bucket_stats: Sequence[Row]
) -> DataFrame:
    return _split_candidate_rows(target, keys, bucket_stats)[0]


def _split_candidate_rows(
    target: DataFrame, keys: DataFrame, bucket_stats: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    return split_by_candidate_keys(
        target,
        keys,
        sum(bucket.key_cnt for bucket in bucket_stats),
        _build_range_predicate(bucket_stats, keys, keys.columns[0]),
    )


def get_affected_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch. Most files are skipped if sorted by the first key column."""
    return semi_join(prefilter_by_keys(target, changes, keys), changes, keys)


def get_changed_rows(df: DataFrame, target: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no identical row in ``target``."""
    return anti_join(df, target, df.columns, nulls_match=True)


def replace_keys(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    batch: str | None = None,
    removed: DataFrame | None = None,
    rebuilt: bool = False,
) -> None:
    """Delete the existing rows whose non-null key is in ``df`` or ``removed``, and insert ``df``.

    Set ``rebuilt`` if ``df`` was recomputed for the keys in ``removed``. It then has no other keys, so it is
    evaluated only for the write.
    """
    if not table.files():
        table.replace(df, batch)
    elif rebuilt:
        _delete_and_insert(table, removed.select(*keys), df.drop(*table.derived), batch)
    else:
        with materialized(df.drop(*table.derived), tight=True) as inserts:
            delete_keys = (
                inserts.select(*keys)
                if removed is None
                else inserts.select(*keys).union(removed.select(*keys))
            )
            _delete_and_insert(table, delete_keys, inserts, batch)


def _delete_and_insert(
    table: Table,
    delete_keys: DataFrame,
    inserts: DataFrame,
    batch: str | None,
    arranged: bool = False,
) -> None:
    """Delete the rows matching ``delete_keys``, which is evaluated several times, and write ``inserts``.

    A few late-arriving keys can affect every file of a large table. A single scan materializes the rows that pass
    a Bloom filter on the keys; these candidates identify the files to rewrite, and only they are shuffled. The
    remaining rows of those files are already sorted, so they are copied without a shuffle.
    """
    keys, target = delete_keys.columns, table.read()
    columns = [name for name in target.columns if name not in table.derived]
    bucket_stats = (
        None if is_small(target) else _collect_bucket_stats(delete_keys, keys)
    )
    affected_files = set()
    unsorted_dfs = []
    sorted_dfs = []
    with ExitStack() as stack:
        if table.files():
            with_file_name = target.select(*columns, expr(FILE_NAME_SQL).alias("_file"))
            candidates = (
                with_file_name
                if bucket_stats is None
                else stack.enter_context(
                    materialized(
                        _get_candidate_rows(with_file_name, delete_keys, bucket_stats)
                    )
                )
            )
            affected_files = {
                file
                for (file,) in semi_join(candidates, delete_keys, keys)
                .select("_file")
                .distinct()
                .collect()
            }
        files_to_copy = (
            set() if bucket_stats is None else affected_files - table.fragments()
        )
        candidate_dfs = (
            [table.read_files(sorted(affected_files - files_to_copy)).select(*columns)]
            if affected_files - files_to_copy
            else []
        )
        if files_to_copy:
            candidate_dfs.append(
                candidates.where(col("_file").isin(files_to_copy)).select(*columns)
            )
            sorted_dfs.append(
                _split_candidate_rows(
                    table.read_files(sorted(files_to_copy)).select(*columns),
                    delete_keys,
                    bucket_stats,
                )[1]
            )
        if candidate_dfs:
            unsorted_dfs.append(anti_join(union_all(candidate_dfs), delete_keys, keys))
        (sorted_dfs if arranged and not is_small(inserts) else unsorted_dfs).append(
            inserts
        )
        if unsorted_dfs:
            sorted_dfs.append(table.arranged(union_all(unsorted_dfs)))
        table.replace_files(
            affected_files, union_all(sorted_dfs).select(*columns), batch, arranged=True
        )


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], batch: str | None = None
) -> None:
    """Upsert the latest change per non-null key. A late-arriving change never overwrites a newer one."""
    if table.has_batch(batch):
        return
    changes = changes.drop(*table.derived)
    candidates = changes.withColumn("_stored", lit(False))
    if table.exists:
        existing = get_affected_rows(table.read(), changes, keys).drop(*table.derived)
        candidates = candidates.unionByName(existing.withColumn("_stored", lit(True)))
    columns = [name for name in candidates.columns if name not in keys]
    latest = get_latest_per_key(
        candidates, keys, columns, order=[*CHANGE_ORDER, "_stored"]
    )
    replace_keys(
        table, latest.where("NOT _stored").select(*changes.columns), keys, batch
    )


def get_new_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose key is not yet in the table. Expects one row per non-null key.

    If ``df`` is expensive to compute, pass ``key_source``: an input that contains all of its keys and is read
    instead to prefilter the table.
    """
    if not table.exists:
        return df
    # Prefilter the table to the batch's keys so that a small batch does not shuffle the whole table.
    existing_keys = prefilter_by_keys(
        table.read(), df if key_source is None else key_source, keys
    ).select(*keys)
    return df.join(existing_keys, list(keys), "left_anti").select(*df.columns)


def append_new_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    batch: str | None = None,
    key_source: DataFrame | None = None,
) -> None:
    """Append the rows returned by ``get_new_rows``. Existing rows are never modified."""
    if not table.has_batch(batch):
        table.append(get_new_rows(table, df, keys, key_source), batch)


def merge_history(
    history: Table,
    change_log: Table,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    carried: Sequence[str] = (),
    batch: str | None = None,
) -> None:
    """Merge new and late-arriving changes into an SCD Type 2 history, with the same result as a full rebuild.

    The history alone is not enough: A on days 1 and 3 is one version, but a late B on day 2 must produce
    A, B, A. Every change is therefore stored once in ``change_log``, and keys with a new change are rebuilt
    from it. The log is written last, so those changes still count as new after an interrupted run.
    """
    if change_log.has_batch(batch):
        return
    changes = filter_not_null(changes, *keys).select(
        *dict.fromkeys([*keys, *CHANGE_ORDER, *tracked, *carried])
    )
    flagged_changes = changes.withColumn(IS_NEW, lit(True))
    with ExitStack() as stack:
        if change_log.exists:
            logged_changes = change_log.read()
            prior_changes = prefilter_by_keys(logged_changes, changes, keys)
            if not is_small(logged_changes):
                # These rows are sampled twice before the shuffle. Materialize them to avoid a full log scan each time.
                prior_changes = stack.enter_context(materialized(prior_changes))
            flagged_changes = flagged_changes.unionByName(
                prior_changes.withColumn(IS_NEW, lit(False))
            )
        merged = stack.enter_context(
            materialized(
                build_changes_and_history(flagged_changes, keys, tracked, carried),
                tight=True,
            )
        )
        valid_from = col("changed_dttm").alias(VALID_FROM)
        versions = merged.where(IS_VERSION).select(
            *keys, valid_from, VALID_TO, *tracked, *carried
        )
        if not history.has_batch(batch):
            if change_log.exists and history.exists:
                _delete_and_insert(
                    history, versions.select(*keys), versions, batch, arranged=True
                )
            else:
                history.replace(versions, batch, arranged=True)
        change_log.append(
            merged.where(IS_NEW).select(*changes.columns), batch, arranged=True
        )


def with_merge_outcome(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Add a merge ``outcome`` column to ``after``: inserted, updated or unchanged."""
    old_values = col("_before")
    outcome = (
        when(old_values.isNull(), "inserted")
        .when(old_values == struct(*compare_cols), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(*keys, struct(*compare_cols).alias("_before")), list(keys), "left"
    )
    return joined.select(*after.columns, outcome.alias("outcome"))

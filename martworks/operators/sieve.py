"""A blocked Bloom filter for separating out rows that cannot match a set of keys, without shuffling them.

The filter is stored as a table of blocks. All bits for a key are in the same block, so probing takes a single
broadcast join. It uses three bytes per key and is capped at ``MAX_BLOCKS`` rows. Exceeding that capacity
only passes more false positives to the exact match downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

MAX_BLOCKS = 1 << 19
# Gives a false positive rate of about 1 in 150.
_KEYS_PER_BLOCK = 20
# The low 24 bits of a key's hash select one bit in each word of a block; the remaining bits select the block.
_BITS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(4)
}


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, key_cnt: int, pushdown_filter: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys`` and rows whose key definitely is not.

    ``key_cnt`` is the approximate number of distinct keys. All rows with the same key end up on the same side.
    ``pushdown_filter`` is a predicate that all ``keys`` satisfy, used to skip rows when scanning for candidates.
    """
    block_index = expr(
        f"pmod(shiftright(_hash, 24), {min(key_cnt // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)})"
    )
    key_hash = xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in keys.dtypes)
    ).alias("_hash")
    words = [expr(f"bit_or({mask}) AS {word}") for word, mask in _BITS.items()]
    bloom_filter = (
        keys.select(key_hash).groupBy(block_index.alias("_block")).agg(*words)
    )
    joined = df.select("*", key_hash).join(
        broadcast(bloom_filter), block_index == col("_block"), "left"
    )
    is_candidate = expr(
        " AND ".join(
            f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in _BITS.items()
        )
    )
    if pushdown_filter is not None:
        is_candidate &= pushdown_filter
    return joined.where(is_candidate).select(*df.columns), joined.where(
        ~is_candidate.eqNullSafe(True)
    ).select(*df.columns)

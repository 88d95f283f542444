"""Blocked Bloom filters implemented entirely with DataFrame operations.

A filter is a table of 64-bit words. All bits for a key fall in the same word, so a probe is a single
broadcast join. The table is capped at ``MAX_WORDS`` rows. Exceeding its capacity only raises the false
positive rate, which sends more rows to the exact check downstream.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from martworks.sources.scratch import materialize

MAX_WORDS = 1 << 22
_BITS_SET_PER_KEY = 3
_KEYS_PER_WORD = 6
# Only non-zero counters are stored as rows, so extra counters cost nothing and make collisions rare.
_COUNTER_WORDS_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    words: DataFrame
    word_cnt: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter containing every ``key`` in ``df``, including null. The input is scanned twice."""
        word_cnt = _word_count(df.count())
        return cls._merged(
            df.select(
                _word_index(key, word_cnt).alias("word"), _key_mask(key).alias("bits")
            ),
            word_cnt,
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, key: str) -> BloomFilter:
        """Build a filter containing every ``key`` that occurs more than once.

        Keys are aggregated into a counting Bloom filter, where a duplicate key raises all its counters to at
        least two. Those counters become the set bits and are folded into a filter sized for their number.
        """
        counter_words = _next_power_of_two(df.count() * _COUNTER_WORDS_PER_KEY)
        hits = df.select(
            _word_index(key, counter_words).alias("word"),
            explode(array(*_key_bits(key))).alias("bits"),
        )
        repeated_bits = materialize(
            hits.groupBy("word", "bits").count().where("count > 1").drop("count")
        )
        word_cnt = min(
            counter_words, _word_count(repeated_bits.count() // _BITS_SET_PER_KEY)
        )
        return cls._merged(
            repeated_bits.withColumn("word", col("word") % word_cnt), word_cnt
        )

    @classmethod
    def _merged(cls, bits: DataFrame, word_cnt: int) -> BloomFilter:
        return cls(bits.groupBy("word").agg(bit_or("bits").alias("bits")), word_cnt)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose ``key`` is possibly present and definitely absent."""
        word = _word_index(key, self.word_cnt).alias("word")
        mask = _key_mask(key).alias("mask")
        probes = df.select(struct("*").alias("row"), word, mask)
        joined = probes.join(broadcast(self.words), "word", "left")
        might_contain = expr("coalesce(bits, 0) & mask = mask")
        return joined.where(might_contain).select("row.*"), joined.where(
            ~might_contain
        ).select("row.*")


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _word_count(key_cnt: int) -> int:
    return min(_next_power_of_two(key_cnt // _KEYS_PER_WORD), MAX_WORDS)


def _word_index(key: str, word_cnt: int) -> Column:
    return pmod(xxhash64(key), lit(word_cnt))


def _key_bits(key: str) -> list[Column]:
    return [
        expr(f"shiftleft(1L, int(xxhash64(`{key}`, {seed}) & 63))")
        for seed in range(_BITS_SET_PER_KEY)
    ]


def _key_mask(key: str) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _key_bits(key))

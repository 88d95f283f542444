"""Fuzzy matching of accounts that share no document but likely belong to the same person.

Blocking avoids an all-pairs comparison. Each name is indexed by a few *signatures*, which ignore case,
spacing and word order: one for the full name, and one for each single-character deletion. Names that differ
by a deletion, insertion, substitution or transposition share a signature, so grouping finds them.
Residences are matched the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from martworks.identity.documents import last_known
from martworks.operators.grouping import aggregate_by_key
from martworks.operators.joins import lookup
from martworks.operators.rows import filter_not_null
from martworks.operators.sieve import split_by_candidate_keys
from martworks.sources.scratch import materialize, materialized

# In shorter words, a one-character difference indicates a different name rather than a typo.
MIN_FUZZY_MATCH_LENGTH = 4
# Names that share only one word must be within this many edits, and within a quarter of their length.
MAX_EDIT_DISTANCE = 4

# Similar names start at the base score, and each matching attribute adds its weight.
_BASE_SCORE = 0.4
_EVIDENCE_WEIGHTS = {
    "same_spelling": 0.15,
    "same_birth_date": 0.35,
    "same_residence": 0.1,
}

_MODULUS = 2**61 - 1


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase words, preserving their order."""
    return regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def explode_signatures(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``signature`` of its ``words``.

    A signature is a sum of word hashes, so one word can be replaced without rehashing the others.
    """

    def hash_word(word: Column | str) -> Column:
        return pmod(xxhash64(word), _MODULUS)

    hash_sum = aggregate(
        "words",
        lit(0).cast("bigint"),
        lambda acc, word: (acc + hash_word(word)) % _MODULUS,
    )
    num_variants = when(
        length("word") >= MIN_FUZZY_MATCH_LENGTH, length("word")
    ).otherwise(0)
    variant = expr("concat(left(word, gap - 1), substr(word, gap + 1))")
    return (
        df.withColumn("whole", hash_sum)
        .select("*", posexplode("words").alias("position", "word"))
        .withColumn("gap", explode(sequence(lit(0), num_variants)))
        .where("gap > 0 OR position = 0")
        .select(
            *df.columns,
            pmod(col("whole") - hash_word("word") + hash_word(variant), _MODULUS).alias(
                "signature"
            ),
        )
    )


def find_likely_matches(customer_feed: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Return likely duplicate account pairs with different ``master_ids``, along with match flags and a score.

    Accounts match on any current or past name and residence, unless both have birth dates that differ by
    more than a day/month swap. If the birth date or the residence matches, the name may have one typo. If
    the name matches, the residence may have one. If both birth date and residence match, the name may have
    several typos, as long as one of its words has at most one.

    Each account in a block is paired only with the block's lowest-id account and its lowest-id account
    without a birth date, so n similar accounts produce about n candidate pairs.
    """
    records = filter_not_null(customer_feed, "customer_id")
    latest_details = records.groupBy("customer_id").agg(
        *map(last_known, ("full_name", "birth_date", "residence"))
    )
    day = F.day("birth_date")
    month = F.month("birth_date")
    birth_key = (
        year("birth_date") * 10_000 + least(day, month) * 100 + greatest(day, month)
    )
    accounts = materialize(
        latest_details.join(master_ids, "customer_id").withColumn("born", birth_key)
    )

    aliases = records.select(
        "customer_id",
        tokenize_name("full_name").alias("name"),
        tokenize_name("residence").alias("home"),
    )
    with_birth_key = lookup(
        aliases.where("size(name) > 0").distinct(),
        accounts.select("customer_id", "born"),
        ["customer_id"],
    )
    # Only names blocked on a single word need the edit distance check, so null out the rest.
    keyed = with_birth_key.select("*", inline(_blocking_keys())).withColumn(
        "name", when(col("by_one_word"), col("name"))
    )
    signatures = _drop_singleton_signatures(
        explode_signatures(keyed).drop("words", "home")
    )

    member = struct("customer_id", "name")
    representatives = array_compact(
        array(F.min(member), F.min(when(isnull("born"), member)))
    )
    blocks = aggregate_by_key(
        signatures,
        ["anchor", "signature"],
        representatives.alias("firsts"),
        F.max("customer_id").alias("last_id"),
    )
    pairs = (
        lookup(
            signatures,
            blocks.where("firsts[0].customer_id < last_id"),
            ["anchor", "signature"],
            "inner",
        )
        .withColumn("first", explode("firsts"))
        .where(
            ~col("by_one_word") | _within_edit_distance(col("name"), col("first.name"))
        )
        .selectExpr(
            "greatest(customer_id, first.customer_id)",
            "least(customer_id, first.customer_id)",
        )
    )
    return _score_pairs(pairs.toDF("customer_id", "match_id").distinct(), accounts)


def _drop_singleton_signatures(signatures: DataFrame) -> DataFrame:
    """Drop nearly all rows whose anchor and signature are unique to one account, shuffling only hashes and ids."""
    with materialized(signatures) as stored:
        hashed = stored.withColumn("slot", xxhash64("anchor", "signature"))
        is_shared = (F.min("customer_id") < F.max("customer_id")).alias("is_shared")
        with materialized(
            aggregate_by_key(hashed, ["slot"], is_shared)
            .where("is_shared")
            .select("slot")
        ) as shared_keys:
            return materialize(
                split_by_candidate_keys(hashed, shared_keys, shared_keys.count())[
                    0
                ].drop("slot")
            )


def _blocking_keys() -> Column:
    """Build an alias's blocking keys: an ``anchor`` that must match exactly, and ``words`` that may have a typo."""

    def build_key(
        kind: str, exact_cols: list[Column | str], words: Column, condition: Column
    ) -> Column:
        anchor = xxhash64(lit(kind), *exact_cols).alias("anchor")
        return when(
            condition,
            struct(
                anchor, words.alias("words"), lit(kind == "both").alias("by_one_word")
            ),
        )

    name, residence = col("name"), col("home")
    has_birth_date = isnotnull("born")
    has_residence = size(residence) > 0
    full_name_keys = array(
        build_key("birth", ["born"], name, has_birth_date),
        build_key("home", [residence], name, has_residence),
        build_key("name", [sort_array(name)], residence, has_residence),
    )
    word_keys = transform(
        name,
        lambda word: build_key(
            "both", ["born", residence], array(word), has_birth_date & has_residence
        ),
    )
    return array_compact(concat(full_name_keys, word_keys))


def _within_edit_distance(left: Column, right: Column) -> Column:
    """Check whether two names are within the edit distance limit, in either original or sorted word order."""
    name_pairs = [
        [array_join(words, " ") for words in pair]
        for pair in ((left, right), map(sort_array, (left, right)))
    ]
    distance = least(*(levenshtein(*pair) for pair in name_pairs))
    return distance <= least(lit(MAX_EDIT_DISTANCE), length(name_pairs[0][0]) / 4)


def _score_pairs(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    match_accounts = accounts.select(
        col("customer_id").alias("match_id"), struct("*").alias("other")
    )
    match_conditions = {
        "same_spelling": sort_array(tokenize_name("full_name"))
        == sort_array(tokenize_name("other.full_name")),
        "same_birth_date": col("birth_date") == col("other.birth_date"),
        "same_residence": col("residence") == col("other.residence"),
    }
    score = sum(
        (col(flag).cast("int") * weight for flag, weight in _EVIDENCE_WEIGHTS.items()),
        lit(_BASE_SCORE),
    )
    return (
        lookup(lookup(pairs, accounts, ["customer_id"]), match_accounts, ["match_id"])
        .where("master_id != other.master_id AND (born = other.born) IS NOT FALSE")
        .select(
            "customer_id",
            col("match_id").alias("match_customer_id"),
            "full_name",
            col("other.full_name").alias("match_full_name"),
            *(
                coalesce(condition, lit(False)).alias(flag)
                for flag, condition in match_conditions.items()
            ),
        )
        .withColumn("score", F.round(score, 2))
    )

"""Hash keys. Each depends only on its own row, so tables can be loaded in any order, without key lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, length, lit, md5, sha2


def surrogate_key(entity: str, business_id: Column) -> Column:
    """Hash an entity name and business id into a surrogate key. Return null if the id is null."""
    return md5(concat(lit(f"{entity}:"), business_id.cast("string")))


def fingerprint(*columns: str) -> Column:
    """Return a null-safe row hash that matches for two rows exactly when all ``columns`` match.

    Each value is length-prefixed, so no string can be mistaken for a separator or a null.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    parts = [
        coalesce(concat(length(col).cast("string"), lit(":"), col), lit("-"))
        for col in string_cols
    ]
    return sha2(concat(*parts), 256)

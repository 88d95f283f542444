"""Parse raw strings into typed values. Malformed values become null and never fail the job.

The rules are SQL expressions, so that readers and catalog views share them.
"""

from __future__ import annotations

# Accepted number formats. Spark's casts alone would also accept tabs and non-ASCII digits.
_MANTISSA = r"[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_PLAIN_DECIMAL = rf"^ *+{_MANTISSA} *+\z"
_SCIENTIFIC_DECIMAL = rf"^ *+{_MANTISSA}[eE][+-]?[0-9]++ *+\z"


def parse_sql(field: str, data_type: str) -> str:
    """Return the SQL expression that parses the string column ``field`` as ``data_type``.

    * A string is unchanged, except that an empty string becomes null.
    * An int is an optional sign and ASCII digits that fit in 32 bits, with optional surrounding spaces.
    * A decimal may also have a decimal comma or point and an exponent, and is rounded half-up to its scale.
    """
    if data_type == "string":
        return f"nullif({field}, '')"
    if data_type == "int":
        return (
            f"CASE WHEN {field} RLIKE r'{_INTEGER}' THEN try_cast({field} AS int) END"
        )
    if data_type.startswith("decimal"):
        return _decimal_sql(field, data_type)
    return f"try_cast({field} AS {data_type})"


def _decimal_sql(field: str, data_type: str) -> str:
    normalized = f"replace({field}, ',', '.')"
    value = f"try_cast({normalized} AS {data_type})"
    # An exponent such as e-999999999 must not reach the exact cast, which would expand it digit by digit.
    magnitude = f"abs(try_cast({normalized} AS double))"
    return f"""CASE
        WHEN {field} RLIKE r'{_PLAIN_DECIMAL}' THEN {value}
        WHEN {field} RLIKE r'{_SCIENTIFIC_DECIMAL}' THEN
            CASE WHEN {magnitude} < 1e-39 THEN CAST(0 AS {data_type}) WHEN {magnitude} < 1e38 THEN {value} END
    END"""

"""Registry of all queries that run on a directory of input tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martworks.analysis import queries as analysis
from martworks.estimates import queries as estimates
from martworks.identity import queries as identity
from martworks.marts import queries as marts
from martworks.plans import queries as plans
from martworks.quality import queries as quality
from martworks.reports import queries as reports
from martworks.star import queries as star
from martworks.vault import queries as vault

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        marts,
        analysis,
        quality,
        plans,
        star,
        vault,
        reports,
        identity,
        estimates,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

"""Joins for querying the star schema through its many-to-one relationships and bridge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from martworks.operators.bounded_joins import bounded_lookup
from martworks.star.model import (
    CAR,
    CUSTOMER,
    FACT,
    FACT_COLUMNS,
    LICENCE,
    MAINTENANCE,
    UNKNOWN_KEY,
    DoorEventSpec,
    Star,
)

# Maps each role to (dimension, parent role). The parent is None if the fact table references it directly.
JOIN_PATHS = {
    "customer": (CUSTOMER, None),
    "licence": (LICENCE, "customer"),
    "car": (CAR, None),
    "maintenance": (MAINTENANCE, "car"),
}


def _get_join_path(role: str | None) -> list[str]:
    return [] if role is None else [*_get_join_path(JOIN_PATHS[role][1]), role]


def join_dimensions(star: Star, *roles: str) -> DataFrame:
    """Return the facts with a struct column per role, for grouping by e.g. ``car.brand`` or ``licence.category``.

    Only dimensions on the join paths to those roles are joined, and no rental is dropped or duplicated.
    """
    required_roles = list(
        dict.fromkeys(step for role in roles for step in _get_join_path(role))
    )

    def join_children(base_df: DataFrame, row_id: str, parent: str | None) -> DataFrame:
        """Join dimensions to each other first, so the facts are shuffled once per path rather than per dimension."""
        result_df = base_df
        for role in required_roles:
            dimension, referenced_by = JOIN_PATHS[role]
            if referenced_by == parent:
                key = dimension.key
                members = (
                    star.read(dimension.name)
                    .where(col(key) != UNKNOWN_KEY)
                    .withColumn(role, struct("*"))
                )
                joined_df = join_children(members, key, role)
                lookup_df = joined_df.select(
                    key, *(name for name in required_roles if name in joined_df.columns)
                )
                result_df = bounded_lookup(
                    result_df, lookup_df, key, row_id, sized_by=(base_df, members)
                )
        return result_df

    return join_children(star.read(FACT).select(*FACT_COLUMNS), "rent_id", None).select(
        *FACT_COLUMNS, *required_roles
    )


def join_through_bridge(
    star: Star, rentals: DataFrame, side: DoorEventSpec
) -> DataFrame:
    """Return one row per rental and door event of the given type, with the event's ``place`` and ``weight``.

    Multiply a rental measure by the weight before summing it, or it is counted once per event.
    ``rentals`` must have at most one row per row of the fact table.
    """
    bridge = star.read(side.bridge)
    places = star.read(side.dimension).select(side.door_key, "place")
    events = bounded_lookup(bridge, places, side.door_key, side.group_key, "inner")
    events = events.select(side.door_key, *events.drop(side.door_key).columns)
    return bounded_lookup(
        events,
        rentals,
        side.group_key,
        side.door_key,
        "inner",
        (bridge, star.read(FACT)),
    )

"""Definitions of the star schema's ten tables. The fact grain is one row per rental."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martworks.sources.schemas import CLOSED, OPENED
from martworks.sources.table import Table

# Foreign key for facts whose customer or car is missing or has not arrived yet.
UNKNOWN_KEY = -1


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension: one row per ``key`` of its ``feed``, overwritten by each change.

    ``columns`` are SQL expressions over a feed row. Each stored row also keeps the ``changed_dttm`` and
    ``record_id`` of its change, which are used to detect stale, late-arriving rows.
    """

    name: str
    feed: str
    key: str
    columns: tuple[str, ...]
    has_unknown_member: bool = False


@dataclass(frozen=True)
class DoorEventSpec:
    """The dimension, bridge and column names for door events with a given ``state``."""

    state: str
    dimension: str
    bridge: str
    group_key: str
    door_key: str
    flag: str


CUSTOMER = Dimension(
    "dim_customer",
    "customer_feed",
    "customer_id",
    ("full_name", "passport", "licence_id", "birth_date", "residence"),
    has_unknown_member=True,
)
LICENCE = Dimension(
    "dim_licence",
    "customer_feed",
    "licence_id",
    (
        "licence_num",
        "category",
        "licence_from_dttm AS valid_from_dttm",
        "licence_to_dttm AS valid_to_dttm",
    ),
)
CAR = Dimension(
    "dim_car",
    "car_feed",
    "car_id",
    ("brand", "release_year", "model_year", "is_available", "cost_per_hour"),
    has_unknown_member=True,
)
MAINTENANCE = Dimension(
    "dim_maintenance",
    "maintenance_feed",
    "maintenance_id",
    (
        "date(start_dttm) AS start_date",
        "date(end_dttm) AS end_date",
        "maintenance_type",
        "car_id",
        "start_dttm",
    ),
)
FINE = Dimension(
    "dim_fine",
    "fine_feed",
    "fine_id",
    (
        "customer_id",
        "place",
        "fixed_dttm AS valid_from_dttm",
        "CASE WHEN is_paid THEN changed_dttm END AS valid_to_dttm",
        "is_paid IS NOT TRUE AS is_opened",
        "is_paid IS TRUE AS is_closed",
    ),
)
DIMENSIONS = (CUSTOMER, LICENCE, CAR, MAINTENANCE, FINE)

OPENINGS = DoorEventSpec(
    OPENED, "dim_car_open", "rent_car_open", "car_open", "car_open_id", "is_opened"
)
CLOSINGS = DoorEventSpec(
    CLOSED, "dim_car_close", "rent_car_close", "car_close", "car_close_id", "is_closed"
)
DOOR_EVENT_SPECS = (OPENINGS, CLOSINGS)

FACT = "fct_rent"
FACT_COLUMNS = (
    "rent_id",
    "customer_id",
    "car_id",
    "car_open",
    "car_close",
    "cost",
    "start_rent_dttm",
    "end_rent_dttm",
)

PRIMARY_KEYS = {
    FACT: ("rent_id",),
    **{dimension.name: (dimension.key,) for dimension in DIMENSIONS},
    **{spec.dimension: (spec.door_key, "valid_from_dttm") for spec in DOOR_EVENT_SPECS},
    **{spec.bridge: (spec.group_key, spec.door_key) for spec in DOOR_EVENT_SPECS},
}

# Tables that grow with event volume are partitioned by the month of this column.
MONTH_PARTITION_COLUMNS = {
    FACT: "start_rent_dttm",
    **{
        name: "valid_from_dttm"
        for spec in DOOR_EVENT_SPECS
        for name in (spec.dimension, spec.bridge)
    },
}
# Files are clustered by each table's merge key, so an incremental load rewrites few of them.
SORT_COLUMNS = {name: key[0] for name, key in PRIMARY_KEYS.items()} | {
    spec.dimension: "rent_id" for spec in DOOR_EVENT_SPECS
}


@dataclass(frozen=True)
class Star:
    """A star schema stored in a folder, with one subfolder per table."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            MONTH_PARTITION_COLUMNS.get(name),
            SORT_COLUMNS[name],
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding the unknown member row."""
        df = self.table(name).read()
        has_unknown_member = any(
            dimension.name == name and dimension.has_unknown_member
            for dimension in DIMENSIONS
        )
        return df.where("record_id IS NOT NULL") if has_unknown_member else df

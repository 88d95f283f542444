"""Specifications of the eighteen vault tables, used by the generic loaders.

A hub's business key is the source ID, since names, car models and contract codes are not unique.
Every table includes that ID alongside its surrogate key and the ``load_dttm`` and ``source_id`` audit columns.
A table's ``key`` is its primary key, and its ``subject`` lists the feed columns that identify a row's source records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martworks.functions.hashing import fingerprint, surrogate_key
from martworks.functions.times import timestamp_literal
from martworks.operators.history import VALID_FROM
from martworks.sources.dataset import Feeds
from martworks.sources.files import Location
from martworks.sources.table import Table


@dataclass(frozen=True)
class Hub:
    """The distinct business keys of an entity across all of its ``feeds``."""

    entity: str
    feeds: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"h_{self.entity}"

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def sk(self) -> str:
        return f"{self.entity}_sk"

    @property
    def key(self) -> tuple[str, ...]:
        return (self.id,)

    subject = key


@dataclass(frozen=True)
class Link:
    """The distinct business key pairs in ``feed``. The left (driving) key maps to one right key at a time.

    The model expects each key of the ``bound`` hub to have exactly one related key, which never changes.
    """

    left: Hub
    right: Hub
    feed: str
    bound: Hub

    @property
    def name(self) -> str:
        return f"l_{self.left.entity}_{self.right.entity}"

    @property
    def hubs(self) -> tuple[Hub, ...]:
        return (self.left, self.right)

    @property
    def feeds(self) -> tuple[str, ...]:
        return (self.feed,)

    @property
    def key(self) -> tuple[str, ...]:
        return (self.left.id, self.right.id)

    subject = key

    @property
    def history(self) -> VersionedSatellite:
        """The effectivity satellite: each left ID's right ID (or null) over time, which the link does not track."""
        return VersionedSatellite(
            f"{self.name}_history", self.left, self.feed, (self.right.id,)
        )


@dataclass(frozen=True)
class Satellite:
    """Descriptive ``attributes`` of a hub: columns of ``feed``, optionally aliased as ``column AS name``.

    Monthly partitioning with ``by_month_of`` helps when each key is updated only for a short time, as with rentals.
    """

    name: str
    hub: Hub
    feed: str
    attributes: tuple[str, ...]
    by_month_of: str | None = field(default=None, kw_only=True)

    @property
    def hubs(self) -> tuple[Hub, ...]:
        return (self.hub,)

    @property
    def columns(self) -> list[str]:
        return [attribute.split(" AS ")[-1] for attribute in self.attributes]

    @property
    def feeds(self) -> tuple[str, ...]:
        return (self.feed,)

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hub.id,)

    subject = key


@dataclass(frozen=True)
class CurrentSatellite(Satellite):
    """SCD Type 1 satellite: one row per hub key, with audit columns updated only when an attribute changes."""


@dataclass(frozen=True)
class VersionedSatellite(Satellite):
    """SCD Type 2 satellite: one row per hub key and period of unchanged attributes."""

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hub.id, VALID_FROM)


@dataclass(frozen=True)
class EventSatellite(Satellite):
    """The latest state of each event, identified by the hub key and its ``event_time``."""

    event_time: str

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hub.id, self.event_time)

    subject = key


TableSpec = Hub | Link | Satellite

CUSTOMER = Hub("customer", ("customer_feed", "rent_feed", "fine_feed"))
LICENCE = Hub("licence", ("customer_feed",))
CAR = Hub("car", ("car_feed", "rent_feed", "maintenance_feed"))
RENT = Hub("rent", ("rent_feed", "door_feed"))
MAINTENANCE = Hub("maintenance", ("maintenance_feed",))
HUBS = (CUSTOMER, LICENCE, CAR, RENT, MAINTENANCE)

CUSTOMER_LICENCE = Link(CUSTOMER, LICENCE, "customer_feed", bound=LICENCE)
RENT_CAR = Link(RENT, CAR, "rent_feed", bound=RENT)
RENT_CUSTOMER = Link(RENT, CUSTOMER, "rent_feed", bound=RENT)
MAINTENANCE_CAR = Link(MAINTENANCE, CAR, "maintenance_feed", bound=MAINTENANCE)
LINKS = (CUSTOMER_LICENCE, RENT_CAR, RENT_CUSTOMER, MAINTENANCE_CAR)

CUSTOMER_INFO = CurrentSatellite(
    "s_customer_info",
    CUSTOMER,
    "customer_feed",
    ("full_name", "passport", "birth_date", "gender", "residence"),
)
LICENCE_INFO = CurrentSatellite(
    "s_licence_info",
    LICENCE,
    "customer_feed",
    (
        "licence_num",
        "category",
        "licence_from_dttm AS valid_from_dttm",
        "licence_to_dttm AS valid_to_dttm",
    ),
)
CAR_INFO = CurrentSatellite(
    "s_car_info", CAR, "car_feed", ("car_model", "brand", "release_year", "model_year")
)
RENT_INFO = CurrentSatellite(
    "s_rent_info",
    RENT,
    "rent_feed",
    (
        "uniq_code",
        "cost AS rent_cost",
        "start_rent_dttm AS rent_start_dttm",
        "end_rent_dttm AS rent_end_dttm",
    ),
    by_month_of="rent_start_dttm",
)
MAINTENANCE_INFO = CurrentSatellite(
    "s_maintenance_info",
    MAINTENANCE,
    "maintenance_feed",
    ("maintenance_num", "start_dttm", "end_dttm", "cost"),
)
CAR_COST = VersionedSatellite("s_car_cost", CAR, "car_feed", ("cost_per_hour",))
CUSTOMER_ACTIVITY = VersionedSatellite(
    "s_customer_isactive", CUSTOMER, "customer_feed", ("is_active",)
)
DOOR_STATE = VersionedSatellite(
    "s_rent_is_car_opened",
    RENT,
    "door_feed",
    ("place", "opened_or_closed"),
    by_month_of="valid_from_dttm",
)
CUSTOMER_FINE = EventSatellite(
    "s_customer_fine",
    CUSTOMER,
    "fine_feed",
    ("fine_reason", "place", "cost", "is_paid"),
    event_time="fixed_dttm",
)
SATELLITES = (
    DOOR_STATE,
    CAR_COST,
    CUSTOMER_ACTIVITY,
    RENT_INFO,
    CUSTOMER_INFO,
    LICENCE_INFO,
    CAR_INFO,
    MAINTENANCE_INFO,
    CUSTOMER_FINE,
)

TABLES = (*SATELLITES, *LINKS, *HUBS)
LINK_HISTORIES = tuple(link.history for link in LINKS)
STORED_TABLES = (*LINK_HISTORIES, *TABLES)


def hashes(hubs: Sequence[Hub], attributes: Sequence[str] = ()) -> dict[str, Column]:
    """Return expressions for each hub's surrogate key and, if ``attributes`` are given, their ``change_hash``."""
    hash_keys = {hub.sk: surrogate_key(hub.entity, col(hub.id)) for hub in hubs}
    return (
        hash_keys | {"change_hash": fingerprint(*attributes)}
        if attributes
        else hash_keys
    )


@dataclass(frozen=True)
class DeliveryRollback:
    """A rollback of one source's records with load times from ``since`` (inclusive) to ``until`` (exclusive)."""

    source_id: str
    since: datetime
    until: datetime

    def covers(self) -> Column:
        load_time = col("load_dttm")
        return (
            (col("source_id") == self.source_id)
            & (load_time >= timestamp_literal(self.since))
            & (load_time < timestamp_literal(self.until))
        )


@dataclass(frozen=True)
class Vault:
    """A Data Vault stored under ``folder``, with one subfolder per table."""

    spark: SparkSession
    folder: str

    def table(self, spec: TableSpec) -> Table:
        partition_time_col = spec.by_month_of if isinstance(spec, Satellite) else None
        hubs = [spec] if isinstance(spec, Hub) else spec.hubs
        derived_columns = hashes(
            hubs, spec.columns if isinstance(spec, CurrentSatellite) else ()
        )
        return Table(
            self.spark,
            f"{self.folder}/{spec.name}",
            partition_time_col,
            spec.key[0],
            derived_columns,
        )

    def change_log(self, spec: VersionedSatellite) -> Table:
        """Return a versioned satellite's full change log, used to merge late-arriving changes."""
        return Table(
            self.spark, f"{self.folder}/change_logs/{spec.name}", sorted_by=spec.hub.id
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return Table(self.spark, f"{self.folder}/{spec.name}").read()

    def record(self, rollback: DeliveryRollback) -> None:
        """Persist a rollback so that later loads exclude its records."""
        rollbacks = {*self._withdrawals(), rollback}
        entries = [
            [item.source_id, item.since.isoformat(), item.until.isoformat()]
            for item in rollbacks
        ]
        self._withdrawal_file().write_json(sorted(entries), overwrite=True)

    def admitted(self, feeds: Feeds) -> Feeds:
        """Return the feeds with this vault's rolled-back records filtered out."""
        for rollback in self._withdrawals():
            feeds = {
                name: feed_df.where(~rollback.covers())
                for name, feed_df in feeds.items()
            }
        return feeds

    def _withdrawal_file(self) -> Location:
        return Location(self.spark, self.folder) / "_withdrawals.json"

    def _withdrawals(self) -> list[DeliveryRollback]:
        entries = (
            self._withdrawal_file().read_json()
            if self._withdrawal_file().exists()
            else []
        )
        return [
            DeliveryRollback(source_id, *map(datetime.fromisoformat, period))
            for source_id, *period in entries
        ]

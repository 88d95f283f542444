"""Schemas and file layouts for all inputs. Schemas are declared and never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from martworks.functions.arithmetic import MONEY

SEMICOLON = ";"
TAB = "\t"


@dataclass(frozen=True)
class Layout:
    """The column names and target types of a delimited text file, in file order.

    Semicolon-delimited files may quote their fields. TSV files have no quoting.
    """

    columns: Mapping[str, str]
    separator: str = SEMICOLON

    @property
    def has_names(self) -> bool:
        """Whether any column is free text, which may contain quoted line breaks."""
        return "string" in self.columns.values()

    @property
    def delivered_schema(self) -> str:
        """The raw Parquet schema: bigint columns such as IDs keep their type, and all others are strings."""
        return ", ".join(
            f"{name} {dtype if dtype == 'bigint' else 'string'}"
            for name, dtype in self.columns.items()
        )


PRICES = Layout({"city_id": "bigint", "product_id": "bigint", "price": MONEY})
WATCHLIST = Layout({"product_id": "bigint"})
CITIES = Layout({"city": "string", "city_id": "bigint"})
PRODUCTS = Layout({"product": "string", "product_id": "bigint"})
CITY_MAP = Layout({"location_id": "bigint", "city_id": "bigint"}, TAB)
PEOPLE = Layout(
    {
        "person_id": "bigint",
        "create_date": "bigint",
        "birth_day": "int",
        "gender": "int",
        "country_id": "bigint",
        "location_id": "bigint",
        "region_id": "bigint",
    },
    TAB,
)

TEXT_INPUTS = {
    "prices": PRICES,
    "watchlist": WATCHLIST,
    "cities": CITIES,
    "products": PRODUCTS,
    "people": PEOPLE,
    "city_map": CITY_MAP,
}

# Gender codes used in the people and customer data.
MALE = 1
FEMALE = 2

# The only valid door event states; values must match exactly.
OPENED = "opened"
CLOSED = "closed"


def _feed(payload_ddl: str) -> str:
    return f"record_id bigint, {payload_ddl}, changed_dttm timestamp_ntz, load_dttm timestamp_ntz, source_id string"


# Change data capture (CDC) feeds for the car rental. Each row is an entity's full state after a change.
# Delivery is at-least-once, and rows with the same record_id are duplicates.
FEEDS = {
    "customer_feed": _feed(
        "customer_id bigint, full_name string, passport string, birth_date date, gender int, residence string, "
        "is_active boolean, licence_id bigint, licence_num string, category string, "
        "licence_from_dttm timestamp_ntz, licence_to_dttm timestamp_ntz"
    ),
    "car_feed": _feed(
        "car_id bigint, car_model string, brand string, release_year int, model_year int, "
        f"is_available boolean, cost_per_hour {MONEY}"
    ),
    "rent_feed": _feed(
        f"rent_id bigint, uniq_code string, customer_id bigint, car_id bigint, cost {MONEY}, "
        "start_rent_dttm timestamp_ntz, end_rent_dttm timestamp_ntz"
    ),
    "door_feed": _feed("rent_id bigint, place string, opened_or_closed string"),
    "maintenance_feed": _feed(
        "maintenance_id bigint, maintenance_num string, car_id bigint, maintenance_type string, "
        f"start_dttm timestamp_ntz, end_dttm timestamp_ntz, cost {MONEY}"
    ),
    "fine_feed": _feed(
        "fine_id bigint, customer_id bigint, fixed_dttm timestamp_ntz, fine_reason string, place string, "
        f"cost {MONEY}, is_paid boolean"
    ),
}

# Sort key for an entity's changes, independent of load order.
CHANGE_ORDER = ("changed_dttm", "record_id")
# Each row's warehouse load timestamp and source system.
AUDIT_COLUMNS = ("load_dttm", "source_id")

"""Builders for small test datasets. All names, document numbers and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martworks.sources.schemas import FEEDS, TEXT_INPUTS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def day(number: float) -> datetime:
    """Return the timestamp for day ``number`` of 2022 (1-based)."""
    return datetime(2021, 12, 31) + timedelta(days=number)


def _to_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def feed(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Create a feed DataFrame from partial rows. ``load_dttm`` defaults to ``changed_dttm``."""
    records = []
    for i, row in enumerate(rows):
        changed_at = row.get("changed_dttm", day(1))
        records.append(
            {
                "record_id": i,
                "changed_dttm": changed_at,
                "load_dttm": changed_at,
                "source_id": "app",
                **row,
            }
        )
    return create_df(spark, FEEDS[name], records)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all twelve input tables as Parquet. Any missing from ``tables`` are written empty."""
    raw_schemas = {
        name: layout.delivered_schema for name, layout in TEXT_INPUTS.items()
    }
    for name, schema in {**raw_schemas, **FEEDS}.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


_NAMES = [
    "Aston",
    "aston",
    " Aston ",
    "Brill",
    'Co;r"by"',
    "Ely\\",
    "Дон",
    "Ёлка",
    "Ёлка",
    "～",
    "😀",
    "a\nb",
    " ",
    "",
]
_SOURCES = ["a", "B", "backfill", "я"]
_UNPARSEABLE = ["NaN", "\\N", '"', "٣", "\t5", ""]
_PRICES = [
    "0",
    "-3,105",
    "0,125",
    " 7 ",
    "12e1",
    "1,5E-1",
    "+4.",
    ",5",
    "1 234,50",
    "1,234,5",
    *_UNPARSEABLE,
]
_BIRTH_DAYS = [
    "-25567",
    "0",
    "19417",
    "19418",
    " 11016 ",
    "+5",
    "2147483647",
    "2147483648",
    "1.0",
    *_UNPARSEABLE,
]
# The batch cutoff, report dates, month boundaries and both DST transitions in the test session's time zone.
_TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 7, 1),
    datetime(2022, 10, 1),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 1),
    datetime(2023, 1, 1),
    datetime(2023, 1, 30),
    datetime(2023, 3, 1),
]
_TIME_DELTAS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=7),
    timedelta(minutes=15),
    timedelta(hours=1),
    timedelta(hours=48),
    timedelta(days=7),
    timedelta(days=75),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve inputs with low cardinality, so ties, duplicates, nulls and boundary values are common."""
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        return rng.choice(_TIMESTAMPS) + rng.choice([-1, 0, 1]) * rng.choice(
            _TIME_DELTAS
        )

    def random_id(count: int) -> int:
        return rng.choice(
            [1, rng.randrange(-1, count), rng.randrange(count), rng.randrange(count)]
        )

    def random_amount() -> Decimal:
        return (
            Decimal(rng.choice([0, -150, 1, 1999, 1999, 250050, rng.randrange(10**5)]))
            / 100
        )

    def generate_nullable(generate: Callable) -> object:
        return None if rng.random() < 0.07 else generate()

    def generate_rows(count: int, **generators) -> list[dict]:
        rows = [
            {name: generate_nullable(generate) for name, generate in generators.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    def generate_changes(
        count: int, period: tuple[str, str] | None = None, **generators
    ) -> list[dict]:
        rows = [
            dict(row)
            for row in generate_rows(
                count, **generators, **dict.fromkeys(period or (), random_timestamp)
            )
        ]
        for record_id, row in zip(rng.sample(range(10**4), len(rows)), rows):
            if period and row[period[0]] and rng.random() < 0.8:
                row[period[1]] = row[period[0]] + rng.choice(_TIME_DELTAS)
            changed_at = random_timestamp()
            loaded_at = changed_at + rng.choice([-1, 1, 1, 1, 1]) * rng.choice(
                _TIME_DELTAS
            )
            row.update(
                record_id=record_id,
                changed_dttm=changed_at,
                load_dttm=loaded_at,
                source_id=rng.choice(_SOURCES),
            )
        return rows + rng.sample(rows, count // 8)

    def one_of(*values):
        return lambda: rng.choice(values)

    def ids(count: int):
        return lambda: random_id(count)

    def random_document_number() -> str:
        return rng.choice(
            [
                "",
                " ",
                "px 1",
                "PX1",
                "é1",
                "É1",
                *(f"PX {rng.randrange(4000)}" for _ in range(90)),
            ]
        )

    random_name = one_of(*_NAMES)
    random_flag = one_of(True, False)
    return {
        "prices": generate_rows(
            900,
            city_id=ids(22),
            product_id=ids(12),
            price=one_of(*_PRICES, *map(str, range(10, 40))),
        ),
        "watchlist": generate_rows(14, product_id=ids(12)),
        "cities": generate_rows(30, city=random_name, city_id=ids(20)),
        "products": generate_rows(20, product=random_name, product_id=ids(11)),
        "city_map": generate_rows(
            36, location_id=lambda: rng.randrange(50), city_id=ids(22)
        ),
        "people": generate_rows(
            300,
            person_id=ids(200),
            create_date=one_of(-(2**63), 2**63 - 1, 5),
            birth_day=one_of(*_BIRTH_DAYS, *map(str, range(-9000, 15000, 250))),
            gender=one_of("1", "2", "1", "2", "02", " 1", "3", "m", "1.0", ""),
            country_id=ids(3),
            location_id=ids(52),
            region_id=ids(4),
        )
        + [{}],
        "customer_feed": generate_changes(
            130,
            ("licence_from_dttm", "licence_to_dttm"),
            customer_id=ids(30),
            full_name=random_name,
            passport=random_document_number,
            birth_date=one_of(date(1980, 2, 29), date(1995, 1, 1)),
            gender=one_of(1, 2),
            residence=random_name,
            is_active=random_flag,
            licence_id=ids(70),
            licence_num=random_document_number,
            category=one_of("B", "В", ""),
        ),
        "car_feed": generate_changes(
            110,
            car_id=ids(12),
            car_model=random_name,
            brand=one_of("Ely", "ELY", "Ely "),
            release_year=one_of(2019, 2020),
            model_year=one_of(2020, 2021),
            is_available=random_flag,
            cost_per_hour=random_amount,
        ),
        "rent_feed": generate_changes(
            350,
            ("start_rent_dttm", "end_rent_dttm"),
            rent_id=ids(180),
            uniq_code=random_document_number,
            customer_id=ids(34),
            car_id=ids(14),
            cost=random_amount,
        ),
        "door_feed": generate_changes(
            600,
            rent_id=ids(190),
            place=one_of(*_NAMES[:5]),
            opened_or_closed=one_of(
                "opened", "closed", "opened", "closed", "opened", "OPENED", ""
            ),
        ),
        "maintenance_feed": generate_changes(
            80,
            ("start_dttm", "end_dttm"),
            maintenance_id=ids(50),
            maintenance_num=random_document_number,
            car_id=ids(15),
            maintenance_type=random_name,
            cost=random_amount,
        ),
        "fine_feed": generate_changes(
            160,
            fine_id=ids(120),
            customer_id=ids(36),
            fixed_dttm=random_timestamp,
            fine_reason=random_name,
            place=random_name,
            cost=random_amount,
            is_paid=random_flag,
        ),
    }

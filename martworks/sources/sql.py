"""DuckDB SQL for reading the inputs, shared by the ``sql`` module of each package.

Those modules define reference queries over views named after the input tables, written for clarity rather
than scale. The tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations


def _parse_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN try_cast({field} AS INTEGER) END"


PRICE = """CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
    THEN try_cast(try_cast(replace(trim(price), ',', '.') AS DECIMAL(38, 12)) AS DECIMAL(18, 2)) END"""
BIRTH_DAY = _parse_integer("birth_day")
GENDER = _parse_integer("gender")

TYPED_PRICES = f"(SELECT city_id, product_id, {PRICE} AS price FROM prices)"
WATCHED_PRICES = f"(SELECT * FROM {TYPED_PRICES} WHERE product_id IN (SELECT product_id FROM watchlist))"
TYPED_PEOPLE = (
    f"(SELECT * REPLACE ({BIRTH_DAY} AS birth_day, {GENDER} AS gender) FROM people)"
)
NAMED_CITIES = "(SELECT nullif(city, '') AS city, city_id FROM cities)"
NAMED_PRODUCTS = "(SELECT nullif(product, '') AS product, product_id FROM products)"
DOOR_EVENTS = """(
    SELECT DISTINCT * FROM door_feed WHERE rent_id IS NOT NULL AND opened_or_closed IN ('opened', 'closed'))"""


def divide_hundredths(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers, rounds half-up and converts the result from hundredths to a decimal."""
    rounded = f"sign({dividend}) * ((2 * abs({dividend})::HUGEINT + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({rounded})::DECIMAL(35, 0) * 0.01)"


def mean_age(as_of: str = "2023-03-01") -> str:
    age_days = f"(DATE '{as_of}' - DATE '1970-01-01') - birth_day::BIGINT"
    return f"((4 * sum({age_days})) // (1461 * count(birth_day)))::INTEGER"


MEAN_PRICE = (
    divide_hundredths("(sum(price) * 100)::HUGEINT", "count(price)")
    + "::DECIMAL(18, 2)"
)


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28, 2)"


def early(feed: str) -> str:
    """Return a subquery that selects the rows of the initial load."""
    return f"(SELECT * FROM {feed} WHERE load_dttm < TIMESTAMP '2023-01-01')"


def current_state_sql(feed: str, *keys: str) -> str:
    """Return a subquery that selects the latest record for each non-null key."""
    return f"""(SELECT * FROM {feed} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY changed_dttm DESC, record_id DESC) = 1)"""


def history_sql(feed: str, key: str, *tracked_cols: str) -> str:
    """Return a subquery for the SCD Type 2 history of the tracked columns, with each version's validity period."""
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER in_time" for name in tracked_cols
    )
    return f"""(
        SELECT *, changed_dttm AS valid_from_dttm,
               lead(changed_dttm) OVER (PARTITION BY {key} ORDER BY changed_dttm) AS valid_to_dttm
        FROM (SELECT * FROM {current_state_sql(feed, key, "changed_dttm")}
              WINDOW in_time AS (PARTITION BY {key} ORDER BY changed_dttm)
              QUALIFY row_number() OVER in_time = 1 OR {has_changed}))"""


RENTALS = current_state_sql("rent_feed", "rent_id")
CUSTOMERS = current_state_sql("customer_feed", "customer_id")
LICENCES = current_state_sql("customer_feed", "licence_id")
CARS = current_state_sql("car_feed", "car_id")
JOBS = current_state_sql("maintenance_feed", "maintenance_id")
FINES = current_state_sql("fine_feed", "fine_id")
RATES = history_sql("car_feed", "car_id", "cost_per_hour")

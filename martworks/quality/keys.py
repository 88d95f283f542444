"""Key and relationship constraint checks for the inputs. Each check returns its violations.

``tables`` maps input table names to typed DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from martworks.operators.constraints import (
    find_cardinality_violations,
    find_key_violations,
    find_orphan_keys,
    find_period_violations,
)
from martworks.operators.rows import (
    get_current_state,
    filter_not_null,
    union_keys,
    union_with_label,
    union_all,
)

Tables = Mapping[str, DataFrame]

LOOKUP_KEYS = {
    "cities": "city_id",
    "products": "product_id",
    "watchlist": "product_id",
    "city_map": "location_id",
}

# Feeds whose history has a composite key of this ID and the change timestamp.
VERSIONED_KEYS = {
    "car_feed": "car_id",
    "customer_feed": "customer_id",
    "door_feed": "rent_id",
}

# Parent table -> (key column, child tables that reference it through a column of the same name).
FOREIGN_KEYS = {
    "cities": ("city_id", ["prices", "city_map"]),
    "products": ("product_id", ["prices", "watchlist"]),
    "customer_feed": ("customer_id", ["rent_feed", "fine_feed"]),
    "car_feed": ("car_id", ["rent_feed", "maintenance_feed"]),
    "rent_feed": ("rent_id", ["door_feed"]),
}

# Rule name -> (feed, parent key, child key). Each parent must have exactly one distinct child.
EXACTLY_ONE_RULES = {
    "rent_car": ("rent_feed", "rent_id", "car_id"),
    "rent_customer": ("rent_feed", "rent_id", "customer_id"),
    "maintenance_car": ("maintenance_feed", "maintenance_id", "car_id"),
    "licence_customer": ("customer_feed", "licence_id", "customer_id"),
}

# Hub name -> (feed, ID column, candidate natural key that could replace the ID if unique).
NATURAL_KEYS = {
    "h_car": ("car_feed", "car_id", "car_model"),
    "h_customer": ("customer_feed", "customer_id", "full_name"),
    "h_licence": ("customer_feed", "licence_id", "licence_num"),
    "h_rent": ("rent_feed", "rent_id", "uniq_code"),
    "h_maintenance": ("maintenance_feed", "maintenance_id", "maintenance_num"),
}


def find_lookup_key_violations(tables: Tables) -> DataFrame:
    """Find null lookup keys, which drop rows from the marts, and duplicate keys, which cause join fan-out."""
    problem_expr = "CASE WHEN has_null THEN 'null_key' WHEN distinct_row_cnt > 1 THEN 'conflict' ELSE 'repeat' END"
    violations = {
        name: find_key_violations(
            tables[name], [key], identity=tables[name].columns
        ).withColumnRenamed(key, "key_id")
        for name, key in LOOKUP_KEYS.items()
    }
    return union_with_label("table_name", violations).selectExpr(
        "table_name",
        "key_id",
        f"{problem_expr} AS problem",
        "row_cnt",
        "distinct_row_cnt",
    )


def find_primary_key_violations(tables: Tables) -> DataFrame:
    """Find raw keys that would violate the primary key of the people table or a versioned satellite."""
    people = tables["people"].withColumnRenamed("person_id", "key_id")
    null_timestamp = lit(None).cast("timestamp_ntz")
    violations = {
        "people": find_key_violations(
            people, ["key_id"], identity=people.columns
        ).withColumn("key_dttm", null_timestamp)
    }
    for name, key in VERSIONED_KEYS.items():
        df = tables[name].withColumnsRenamed(
            {key: "key_id", "changed_dttm": "key_dttm"}
        )
        violations[name] = find_key_violations(
            df, ["key_id", "key_dttm"], identity=["record_id"]
        )
    problem_expr = "if(has_null, 'null_key', 'duplicate') AS problem"
    return union_with_label("table_name", violations).selectExpr(
        "table_name", "key_id", "key_dttm", problem_expr, "row_cnt", "distinct_row_cnt"
    )


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Find foreign keys with no matching parent row."""
    return union_all(
        find_orphan_keys(tables[parent], {name: tables[name] for name in children}, key)
        for parent, (key, children) in FOREIGN_KEYS.items()
    )


def cardinality_problems(tables: Tables) -> DataFrame:
    """Find violations of the exactly-one rules across the full history, and referenced cars with no rate."""
    violations = {
        rule: find_cardinality_violations(
            tables[feed], parent_key, child_key, least=1, most=1
        )
        for rule, (feed, parent_key, child_key) in EXACTLY_ONE_RULES.items()
    }
    referenced_cars = union_keys(
        "car_id", tables["rent_feed"], tables["maintenance_feed"]
    )
    rates = tables["car_feed"].select("car_id", lit(True).alias("has_rate"))
    car_rate_flags = rates.unionByName(referenced_cars, allowMissingColumns=True)
    violations["car_cost"] = find_cardinality_violations(
        car_rate_flags, "car_id", "has_rate", least=1, most=None
    )
    return union_with_label("rule_name", violations)


def find_natural_key_violations(tables: Tables) -> DataFrame:
    """Find natural keys that are null or shared by multiple IDs and so cannot be a hub's business key."""
    keys_by_hub = {
        hub: get_current_state(tables[feed], key, natural_key).toDF(
            "id", "business_key"
        )
        for hub, (feed, key, natural_key) in NATURAL_KEYS.items()
    }
    return (
        union_with_label("hub_name", keys_by_hub)
        .groupBy("hub_name", "business_key")
        .agg(
            count("*").alias("id_cnt"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where("business_key IS NULL OR id_cnt > 1")
    )


def find_licence_period_violations(customer_feed: DataFrame) -> DataFrame:
    """Find null starts, inverted bounds, overlaps and gaps in each customer's licence validity periods."""
    period_columns = ["licence_from_dttm", "licence_to_dttm"]
    licences = filter_not_null(
        get_current_state(customer_feed, "licence_id", "customer_id", *period_columns),
        "customer_id",
    )
    customer_keys = customer_feed.select("customer_id")
    violations = find_period_violations(
        licences,
        ["customer_id"],
        *period_columns,
        row_id="licence_id",
        sized_by=customer_keys,
    )
    return violations.select("licence_id", "customer_id", "problem", *period_columns)

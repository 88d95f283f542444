"""DuckDB reference queries for the data quality checks."""

from __future__ import annotations

from martworks.quality.inputs import FEED_KEYS
from martworks.quality.keys import (
    EXACTLY_ONE_RULES,
    FOREIGN_KEYS,
    NATURAL_KEYS,
    VERSIONED_KEYS,
)
from martworks.sources.schemas import TEXT_INPUTS
from martworks.sources.sql import (
    BIRTH_DAY,
    GENDER,
    LICENCES,
    NAMED_CITIES,
    NAMED_PRODUCTS,
    PRICE,
    current_state_sql,
)

_PARSE_EXPRESSIONS = {"price": PRICE, "birth_day": BIRTH_DAY, "gender": GENDER}

INPUT_FIELD_VALIDATION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field}' AS column_name, count(*) AS row_cnt,
           count(*) FILTER (coalesce({field}::VARCHAR, '') = '') AS missing_cnt,
           count(*) FILTER ({field}::VARCHAR <> '' AND {_PARSE_EXPRESSIONS.get(field, field)} IS NULL) AS unreadable_cnt
    FROM {table}
    """ for table, schema in TEXT_INPUTS.items() for field in schema.columns)

FEED_LOAD_AUDIT = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, source_id, load_dttm::DATE AS load_date, count(*) AS row_cnt,
           count(DISTINCT record_id) AS record_cnt,
           count(DISTINCT record_id) FILTER ({key} IS NULL) AS null_key_cnt,
           count(DISTINCT record_id) FILTER (load_dttm > changed_dttm + INTERVAL 48 HOURS) AS late_cnt,
           min(changed_dttm) AS oldest_changed_dttm
    FROM {feed} GROUP BY ALL
    """ for feed, key in FEED_KEYS.items())

CHECK_LOOKUP_KEYS = f"""
SELECT table_name, key_id,
       CASE WHEN key_id IS NULL THEN 'null_key' WHEN count(DISTINCT [rest]) > 1 THEN 'conflict'
            ELSE 'repeat' END AS problem,
       count(*) AS row_cnt, count(DISTINCT [rest]) AS distinct_row_cnt
FROM (SELECT 'cities' AS table_name, city_id AS key_id, city AS rest FROM {NAMED_CITIES}
      UNION ALL SELECT 'products', product_id, product FROM {NAMED_PRODUCTS}
      UNION ALL SELECT 'watchlist', product_id, NULL FROM watchlist
      UNION ALL SELECT 'city_map', location_id, city_id::VARCHAR FROM city_map)
GROUP BY table_name, key_id HAVING key_id IS NULL OR count(*) > 1
"""

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_id, {timestamp_expr} AS key_dttm,
           CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
           count(*) AS row_cnt, count(DISTINCT whole_row) AS distinct_row_cnt
    FROM {table} whole_row GROUP BY key_id, key_dttm HAVING key_id IS NULL OR count(*) > 1
    """
    for table, key, timestamp_expr in [
        ("people", "person_id", "NULL::TIMESTAMP"),
        *((feed, key, "changed_dttm") for feed, key in VERSIONED_KEYS.items()),
    ]
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, {key} AS missing_id, count(*) AS row_cnt
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY ALL
    """ for parent, (key, children) in FOREIGN_KEYS.items() for child in children)

_CARS_WITHOUT_RATE = """
SELECT 'car_cost' AS rule_name, car_id AS parent_id, 0::BIGINT AS child_cnt
FROM (SELECT car_id FROM rent_feed UNION SELECT car_id FROM maintenance_feed) ANTI JOIN car_feed USING (car_id)
WHERE car_id IS NOT NULL
"""

CHECK_CARDINALITY = _CARS_WITHOUT_RATE + "".join(f"""
    UNION ALL SELECT '{rule}', {parent_key}, count(DISTINCT {child_key}) FROM {feed}
    WHERE {parent_key} IS NOT NULL GROUP BY {parent_key} HAVING count(DISTINCT {child_key}) <> 1
    """ for rule, (feed, parent_key, child_key) in EXACTLY_ONE_RULES.items())

CHECK_BUSINESS_KEYS = " UNION ALL ".join(f"""
    SELECT '{hub}' AS hub_name, {natural_key} AS business_key, count(*) AS id_cnt,
           min({key}) AS min_id, max({key}) AS max_id
    FROM {current_state_sql(feed, key)} GROUP BY {natural_key} HAVING {natural_key} IS NULL OR count(*) > 1
    """ for hub, (feed, key, natural_key) in NATURAL_KEYS.items())

CHECK_LICENCE_VALIDITY = f"""
WITH licences AS (
    SELECT *, licence_from_dttm AS since, coalesce(licence_to_dttm, 'infinity') AS until
    FROM {LICENCES} WHERE customer_id IS NOT NULL),
compared AS (
    SELECT *, max(until) FILTER (since < until) OVER (
        PARTITION BY customer_id ORDER BY since, licence_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM licences)
SELECT licence_id, customer_id,
       CASE WHEN since IS NULL THEN 'no_start' WHEN until <= since THEN 'inverted'
            WHEN since < reach THEN 'overlap' WHEN since > reach THEN 'gap' END AS problem,
       licence_from_dttm, licence_to_dttm
FROM compared WHERE problem IS NOT NULL
"""

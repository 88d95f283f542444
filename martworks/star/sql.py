"""DuckDB SQL equivalents of the star schema tables, each expressed as a single pass over the full feed."""

from __future__ import annotations

from martworks.sources.sql import (
    CARS,
    CUSTOMERS,
    DOOR_EVENTS,
    FINES,
    JOBS,
    LICENCES,
    RENTALS,
    current_state_sql,
    early,
)


def resolve_key_sql(key: str, feed: str) -> str:
    return f"CASE WHEN {key} IN (SELECT {key} FROM {feed}) THEN {key} ELSE -1 END"


def _door_group(state: str) -> str:
    return f"CASE WHEN rent_id IN (SELECT rent_id FROM door_feed WHERE opened_or_closed = '{state}') THEN rent_id END"


_EARLY_RENTALS = current_state_sql(early("rent_feed"), "rent_id")

DIM_CUSTOMER_UPSERT = f"SELECT customer_id, full_name, passport, licence_id, birth_date, residence FROM {CUSTOMERS}"

DIM_LICENCE_UPSERT = f"""
SELECT licence_id, licence_num, category, licence_from_dttm AS valid_from_dttm, licence_to_dttm AS valid_to_dttm
FROM {LICENCES}
"""

DIM_FINE_UPSERT = f"""
SELECT fine_id, customer_id, place, fixed_dttm AS valid_from_dttm,
       CASE WHEN is_paid THEN changed_dttm END AS valid_to_dttm,
       NOT coalesce(is_paid, false) AS is_opened, coalesce(is_paid, false) AS is_closed
FROM {FINES}
"""

DIM_CAR_LOAD = f"""
SELECT car_id, brand, release_year, model_year, is_available, cost_per_hour, maintenance_id, maintenance_type,
       start_dttm::DATE AS start_date, end_dttm::DATE AS end_date
FROM {CARS} LEFT JOIN (
    SELECT * FROM {JOBS} WHERE start_dttm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY start_dttm DESC, maintenance_id DESC) = 1) USING (car_id)
"""

FCT_RENT_BUILD = f"""
SELECT rent_id, {resolve_key_sql("customer_id", "customer_feed")} AS customer_id, {resolve_key_sql("car_id", "car_feed")} AS car_id,
       {_door_group("opened")} AS car_open, {_door_group("closed")} AS car_close, cost, start_rent_dttm, end_rent_dttm
FROM {RENTALS}
"""

FCT_RENT_MERGE = f"""
SELECT rent_id, date_trunc('month', r.start_rent_dttm)::DATE AS rent_month,
       r.customer_id, r.car_id, r.cost, r.start_rent_dttm, r.end_rent_dttm,
       CASE WHEN e.record_id IS NULL THEN 'inserted'
            WHEN (r.customer_id, r.car_id, r.cost, r.start_rent_dttm, r.end_rent_dttm) IS DISTINCT FROM
                 (e.customer_id, e.car_id, e.cost, e.start_rent_dttm, e.end_rent_dttm) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {RENTALS} r LEFT JOIN {_EARLY_RENTALS} e USING (rent_id)
"""

FCT_RENT_KEY_REPAIR = f"""
SELECT rent_id, new_customer AS customer_id, new_car AS car_id, cost,
       old_customer <> new_customer OR old_car <> new_car AS repaired
FROM (SELECT rent_id, cost,
             {resolve_key_sql("customer_id", early("customer_feed"))} AS old_customer,
             {resolve_key_sql("car_id", early("car_feed"))} AS old_car,
             {resolve_key_sql("customer_id", "customer_feed")} AS new_customer,
             {resolve_key_sql("car_id", "car_feed")} AS new_car
      FROM {_EARLY_RENTALS})
"""

DOOR_DIMENSIONS_BUILD = f"""
SELECT if(opened_or_closed = 'opened', 'dim_car_open', 'dim_car_close') AS table_name, record_id AS door_id,
       rent_id, place, changed_dttm AS valid_from_dttm,
       lead(changed_dttm) OVER (PARTITION BY rent_id ORDER BY changed_dttm, record_id) AS valid_to_dttm
FROM {DOOR_EVENTS}
"""

DOOR_BRIDGES_BUILD = f"""
SELECT if(opened_or_closed = 'opened', 'rent_car_open', 'rent_car_close') AS table_name, rent_id AS group_key,
       record_id AS door_id, 1 / count(*) OVER (PARTITION BY rent_id, opened_or_closed) AS weight
FROM {DOOR_EVENTS}
"""

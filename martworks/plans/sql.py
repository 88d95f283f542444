"""DuckDB reference queries for the end-to-end star and vault loads."""

from __future__ import annotations

from collections.abc import Mapping

from martworks.sources.schemas import FEEDS
from martworks.sources.sql import (
    CARS,
    CUSTOMERS,
    DOOR_EVENTS,
    FINES,
    JOBS,
    LICENCES,
    RATES,
    RENTALS,
    total,
)
from martworks.star.sql import FCT_RENT_BUILD
from martworks.vault import sql as vault
from martworks.vault.model import HUBS, LINKS, TABLES


def _row_counts_sql(tables: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_cnt FROM {relation}"
        for name, relation in tables.items()
    )


_OPENINGS = f"{DOOR_EVENTS} WHERE opened_or_closed = 'opened'"
_CLOSINGS = f"{DOOR_EVENTS} WHERE opened_or_closed = 'closed'"

STAR_LOAD = _row_counts_sql(
    {
        "fct_rent": RENTALS,
        "dim_customer": CUSTOMERS,
        "dim_licence": LICENCES,
        "dim_car": CARS,
        "dim_maintenance": JOBS,
        "dim_fine": FINES,
        "dim_car_open": _OPENINGS,
        "dim_car_close": _CLOSINGS,
        "rent_car_open": _OPENINGS,
        "rent_car_close": _CLOSINGS,
    }
)

STAR_INCREMENTAL_LOAD = FCT_RENT_BUILD

STAR_REVENUE_BY_CLOSING_PLACE = f"""
SELECT place, brand, l.category, count(*) AS closing_cnt, sum(coalesce(cost, 0)::DOUBLE / closings) AS revenue
FROM (SELECT rent_id, place, count(*) OVER (PARTITION BY rent_id) AS closings FROM {_CLOSINGS})
JOIN {RENTALS} r USING (rent_id)
LEFT JOIN {CARS} k ON k.car_id = nullif(r.car_id, -1)
LEFT JOIN {CUSTOMERS} c ON c.customer_id = nullif(r.customer_id, -1)
LEFT JOIN {LICENCES} l ON l.licence_id = c.licence_id
GROUP BY ALL
"""

_VAULT_ROWS = {
    **{
        hub.name: f"(SELECT business_id AS {hub.id} FROM ({vault.VAULT_HUBS_LOAD}) WHERE hub_name = '{hub.name}')"
        for hub in HUBS
    },
    **{
        link.name: f"""(
            SELECT left_id AS {link.left.id}, right_id AS {link.right.id}
            FROM ({vault.VAULT_LINKS_LOAD}) WHERE link_name = '{link.name}')"""
        for link in LINKS
    },
    "s_customer_info": CUSTOMERS,
    "s_licence_info": LICENCES,
    "s_car_info": CARS,
    "s_rent_info": RENTALS,
    "s_maintenance_info": JOBS,
    "s_customer_fine": f"({vault.SAT_CUSTOMER_FINE_LOAD})",
    "s_car_cost": RATES,
    "s_customer_isactive": f"({vault.SAT_CUSTOMER_ACTIVITY_LOAD})",
    "s_rent_is_car_opened": f"({vault.SAT_DOOR_STATE_LOAD})",
}
_VAULT_COST_COLUMNS = {
    "s_car_cost": "cost_per_hour",
    **dict.fromkeys(["s_rent_info", "s_maintenance_info", "s_customer_fine"], "cost"),
}

VAULT_LOAD = _row_counts_sql(_VAULT_ROWS)


def _with_filtered_feeds(condition: str, query: str) -> str:
    """Wrap the query in CTEs that filter every feed by the given condition."""
    feed_ctes = ", ".join(
        f"{name} AS NOT MATERIALIZED (SELECT * FROM main.{name} WHERE {condition})"
        for name in FEEDS
    )
    return f"(WITH {feed_ctes} SELECT * FROM ({query}))"


_NOT_ROLLED_BACK_FILTER = "NOT (source_id = 'backfill' AND date_trunc('month', load_dttm) = DATE '2023-02-01')"

VAULT_DELIVERY_ROLLBACK = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, count(is_stored) AS row_cnt, count(*) - count(is_stored) AS removed_cnt,
           count(*) - count(was_stored) AS added_cnt, {total(_VAULT_COST_COLUMNS.get(spec.name, "0"))} AS cost_sum
    FROM (SELECT {", ".join(spec.key)}, true AS was_stored FROM {_VAULT_ROWS[spec.name]})
    FULL JOIN {_with_filtered_feeds(_NOT_ROLLED_BACK_FILTER, f"SELECT *, true AS is_stored FROM {_VAULT_ROWS[spec.name]}")}
        USING ({", ".join(spec.key)})
    """ for spec in TABLES)

_REVENUE_BY_CATEGORY = f"""
SELECT l.category, count(*) AS rent_cnt, count(DISTINCT c.customer_id) AS customer_cnt, {total("cost")} AS revenue
FROM ({vault.VAULT_TO_STAR}) r
LEFT JOIN {CUSTOMERS} c ON c.customer_id = nullif(r.customer_id, -1)
LEFT JOIN {LICENCES} l ON l.licence_id = c.licence_id
GROUP BY l.category
"""

WAREHOUSE_SQL_REPORT = " UNION ALL ".join(
    f"SELECT {batch_no} AS batch_no, * FROM {_with_filtered_feeds(load_filter, _REVENUE_BY_CATEGORY)}"
    for batch_no, load_filter in enumerate(
        ["load_dttm < TIMESTAMP '2023-01-01'", "true"], 1
    )
)

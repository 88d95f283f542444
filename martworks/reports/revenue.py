"""Revenue breakdowns and car profitability reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from martworks.functions.arithmetic import MONEY_TOTAL, sum_money
from martworks.functions.times import month_start
from martworks.operators.bridges import allocate
from martworks.operators.joins import lookup
from martworks.operators.ranking import with_descending_rank
from martworks.operators.rows import get_current_state
from martworks.operators.subtotals import with_subtotals
from martworks.sources.schemas import OPENED
from martworks.sources.scratch import materialize
from martworks.star.doors import get_door_events


def _rental_measures() -> list[Column]:
    return [
        count("*").alias("rent_cnt"),
        count_distinct("customer_id").alias("customer_cnt"),
        sum_money("cost").alias("revenue"),
    ]


def aggregate_by_brand_and_category(
    rent_feed: DataFrame, car_feed: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Aggregate rentals, customers and revenue by car brand and licence category, using null where unknown."""
    customers_df = get_current_state(customer_feed, "customer_id", "licence_id")
    categories_df = customers_df.join(
        get_current_state(customer_feed, "licence_id", "category"), "licence_id", "left"
    )
    rentals_df = get_current_state(
        rent_feed, "rent_id", "customer_id", "car_id", "cost"
    )
    enriched_df = lookup(
        rentals_df, get_current_state(car_feed, "car_id", "brand"), ["car_id"]
    )
    return (
        lookup(enriched_df, categories_df, ["customer_id"])
        .groupBy("brand", "category")
        .agg(*_rental_measures())
    )


def aggregate_by_month_and_residence(
    rent_feed: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Aggregate rentals, customers and revenue by month and residence, with subtotals for each and a grand total."""
    rentals_df = get_current_state(
        rent_feed, "rent_id", "customer_id", "cost", "start_rent_dttm"
    )
    enriched_df = lookup(
        rentals_df,
        get_current_state(customer_feed, "customer_id", "residence"),
        ["customer_id"],
    )
    levels = {
        "month_residence": ["rent_month", "residence"],
        "month": ["rent_month"],
        "residence": ["residence"],
    }
    return with_subtotals(
        enriched_df.withColumn("rent_month", month_start("start_rent_dttm")),
        levels,
        _rental_measures(),
    )


def aggregate_by_opening_place(rent_feed: DataFrame, door_feed: DataFrame) -> DataFrame:
    """Aggregate revenue by opening location, allocating each rental's cost evenly across its door-open events."""
    open_events_df = get_door_events(door_feed).where(col("opened_or_closed") == OPENED)
    openings_df = open_events_df.select("rent_id", "record_id", "place").distinct()
    cost = coalesce(col("cost").cast("double"), lit(0.0))
    allocated_df = allocate(
        get_current_state(rent_feed, "rent_id", "cost"),
        cost,
        openings_df,
        "rent_id",
        ["place"],
    )
    return allocated_df.toDF("place", "opening_cnt", "rent_cnt", "revenue")


def car_profitability(
    car_feed: DataFrame, rent_feed: DataFrame, maintenance_feed: DataFrame
) -> DataFrame:
    """Compute each car's margin (rental revenue minus maintenance cost) and rank by margin within each brand."""

    def aggregate_by_car(
        feed: DataFrame, key: str, count_col: str, total_col: str
    ) -> DataFrame:
        current_df = get_current_state(feed, key, "car_id", "cost")
        return current_df.groupBy("car_id").agg(
            count("*").alias(count_col), sum_money("cost").alias(total_col)
        )

    margins_df = (
        get_current_state(car_feed, "car_id", "brand")
        .join(
            aggregate_by_car(rent_feed, "rent_id", "rent_cnt", "revenue"),
            "car_id",
            "left",
        )
        .join(
            aggregate_by_car(
                maintenance_feed,
                "maintenance_id",
                "maintenance_cnt",
                "maintenance_cost",
            ),
            "car_id",
            "left",
        )
        .fillna(0, ["rent_cnt", "revenue", "maintenance_cnt", "maintenance_cost"])
        .withColumn(
            "margin", (col("revenue") - col("maintenance_cost")).cast(MONEY_TOTAL)
        )
    )
    return with_descending_rank(
        materialize(margins_df), ["brand"], "margin", "brand_rank"
    )

"""Population demographics aggregated by geography."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from martworks.functions.arithmetic import sum_counts
from martworks.functions.times import age_band, mean_age
from martworks.marts.stages import location_totals
from martworks.operators.graphs import connected_components
from martworks.operators.joins import lookup
from martworks.operators.rows import filter_not_null
from martworks.operators.subtotals import with_subtotals
from martworks.sources.schemas import MALE, FEMALE


def age_gender_pyramid(
    people: DataFrame, city_map: DataFrame, as_of: date, band_years: int = 5
) -> DataFrame:
    """Count people by gender per mapped city and age band. The band is null for unknown or future birth dates."""
    band_counts = people.groupBy(
        "location_id", age_band(col("birth_day"), as_of, band_years).alias("age_band")
    ).agg(
        count("*").alias("people_cnt"),
        count_if(col("gender") == MALE).alias("men_cnt"),
        count_if(col("gender") == FEMALE).alias("women_cnt"),
    )
    return (
        band_counts.join(filter_not_null(city_map, "city_id").distinct(), "location_id")
        .groupBy("city_id", "age_band")
        .agg(
            F.sum("men_cnt").alias("men_cnt"),
            F.sum("women_cnt").alias("women_cnt"),
            expr("sum(people_cnt - men_cnt - women_cnt) AS other_cnt"),
        )
    )


def geography_rollup(people: DataFrame, as_of: date) -> DataFrame:
    """Roll up row, distinct person and gender counts and mean age by region, by country and overall."""
    grouping_sets = {"region": ["country_id", "region_id"], "country": ["country_id"]}
    measures = [
        count("*").alias("row_cnt"),
        count_distinct("person_id").alias("person_cnt"),
        count_if(col("gender") == MALE).alias("men_cnt"),
        count_if(col("gender") == FEMALE).alias("women_cnt"),
        mean_age(F.sum("birth_day"), count("birth_day"), as_of).alias("age_avg"),
    ]
    return with_subtotals(people, grouping_sets, measures)


def crosswalk_areas(city_map: DataFrame, people: DataFrame) -> DataFrame:
    """Group cities that share locations into areas (connected components) so that no person is double-counted."""
    crosswalk = filter_not_null(city_map, "location_id", "city_id")
    areas = connected_components(crosswalk, "city_id", ["location_id"], "area_id")

    # All cities mapped to a location belong to the same area, so any of them works as the join key.
    locations = crosswalk.groupBy("location_id").agg(F.min("city_id").alias("city_id"))
    area_totals = (
        lookup(
            locations.join(location_totals(people), "location_id", "left"),
            areas,
            ["city_id"],
        )
        .groupBy("area_id")
        .agg(
            count("*").alias("location_cnt"),
            sum_counts("people_cnt").alias("people_cnt"),
        )
    )
    city_counts = areas.groupBy("area_id").agg(count("*").alias("city_cnt"))
    return lookup(areas, city_counts.join(area_totals, "area_id"), ["area_id"])

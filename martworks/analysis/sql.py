"""DuckDB SQL equivalents of the price and population analyses."""

from __future__ import annotations

from martworks.marts.sql import PRICE_STATS
from martworks.sources.sql import (
    MEAN_PRICE,
    TYPED_PEOPLE,
    TYPED_PRICES,
    WATCHED_PRICES,
    mean_age,
    total,
)

_CITY_PRICES = f"""(
    SELECT city_id, product_id, {MEAN_PRICE} AS city_price, avg(price) AS exact_price
    FROM {WATCHED_PRICES} WHERE city_id IS NOT NULL AND price IS NOT NULL GROUP BY city_id, product_id)"""
_CROSSWALK_PAIRS = "(SELECT DISTINCT * FROM city_map WHERE location_id IS NOT NULL AND city_id IS NOT NULL)"
_RESIDENTS = (
    f"(SELECT * FROM {TYPED_PEOPLE} JOIN {_CROSSWALK_PAIRS} USING (location_id))"
)

CITY_TOP_PRODUCTS = f"""
SELECT city_id, side,
       (row_number() OVER (PARTITION BY city_id, side ORDER BY direction * city_price::DECIMAL(20, 2), product_id))
           ::INTEGER AS rank_no,
       product_id, city_price AS avg_price
FROM {_CITY_PRICES}, (VALUES ('dearest', -1), ('cheapest', 1)) sides(side, direction)
QUALIFY rank_no <= 3
"""

CITY_PRICE_INDEX = f"""
SELECT city_id, count(*) AS product_cnt, {total("city_price")} AS basket_cost, {total("avg_price")} AS overall_cost,
       basket_cost::DOUBLE / nullif(overall_cost, 0)::DOUBLE AS price_index
FROM {_CITY_PRICES} JOIN ({PRICE_STATS}) USING (product_id) GROUP BY city_id
"""

PRICE_OUTLIERS = f"""
WITH medians AS (
    SELECT product_id, price AS median_price FROM {TYPED_PRICES} WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price)
        = (count(*) OVER (PARTITION BY product_id) + 1) // 2)
SELECT city_id, product_id, price, median_price,
       CASE WHEN price > 5 * median_price::DECIMAL(28, 2) THEN 'high'
            WHEN 5 * price::DECIMAL(28, 2) < median_price THEN 'low' END AS side
FROM {TYPED_PRICES} JOIN medians USING (product_id) WHERE side IS NOT NULL
"""

POPULATION_WEIGHTED_PRICES = f"""
SELECT product_id, count(*) AS city_cnt, sum(weight)::BIGINT AS people_cnt,
       sum(weight * exact_price) / sum(weight) AS weighted_price, avg(exact_price) AS plain_price
FROM {_CITY_PRICES} JOIN (SELECT city_id, count(*) AS weight FROM {_RESIDENTS} GROUP BY city_id) USING (city_id)
GROUP BY product_id
"""

PRICE_AGE_CORRELATION = f"""
SELECT product_id, count(*) AS city_cnt,
       CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT city_price) > 1
            THEN round(corr(age, city_price), 6) END AS correlation
FROM {_CITY_PRICES} JOIN (SELECT city_id, {mean_age()} AS age FROM {_RESIDENTS} GROUP BY city_id) USING (city_id)
WHERE age IS NOT NULL GROUP BY product_id
"""

AGE_GENDER_PYRAMID = f"""
SELECT city_id, CASE WHEN days >= 0 THEN (floor(days / 365.25::DOUBLE / 5) * 5)::INTEGER END AS age_band,
       count(*) FILTER (gender = 1) AS men_cnt, count(*) FILTER (gender = 2) AS women_cnt,
       count(*) FILTER (gender IS NULL OR gender NOT IN (1, 2)) AS other_cnt
FROM (SELECT *, (DATE '2023-03-01' - DATE '1970-01-01') - birth_day::BIGINT AS days FROM {_RESIDENTS})
GROUP BY ALL
"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE grouping(country_id, region_id) WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country_id, region_id, count(*) AS row_cnt, count(DISTINCT person_id) AS person_cnt,
       count(*) FILTER (gender = 1) AS men_cnt, count(*) FILTER (gender = 2) AS women_cnt, {mean_age()} AS age_avg
FROM {TYPED_PEOPLE} GROUP BY ROLLUP (country_id, region_id)
"""

CROSSWALK_CITY_GROUPS = f"""
WITH RECURSIVE pairs AS {_CROSSWALK_PAIRS},
ties AS (SELECT DISTINCT a.city_id, b.city_id AS other_id FROM pairs a JOIN pairs b USING (location_id)),
chains AS (
    SELECT * FROM ties
    UNION SELECT chains.city_id, ties.other_id FROM chains JOIN ties ON chains.other_id = ties.city_id),
areas AS (SELECT city_id, min(other_id) AS area_id FROM chains GROUP BY city_id),
locations AS (SELECT DISTINCT area_id, location_id FROM areas JOIN pairs USING (city_id))
SELECT city_id, area_id, count(*) OVER (PARTITION BY area_id) AS city_cnt,
       (SELECT count(*) FROM locations l WHERE l.area_id = areas.area_id) AS location_cnt,
       (SELECT count(*) FROM locations l JOIN people USING (location_id) WHERE l.area_id = areas.area_id) AS people_cnt
FROM areas
"""

"""DuckDB SQL equivalents of the mart and diagnostic queries."""

from __future__ import annotations

from martworks.sources.sql import (
    MEAN_PRICE,
    NAMED_CITIES,
    NAMED_PRODUCTS,
    TYPED_PEOPLE,
    TYPED_PRICES,
    WATCHED_PRICES,
    divide_hundredths,
    mean_age,
)

PRICE_STATS = f"""
SELECT product_id, max(price) AS max_price, {MEAN_PRICE} AS avg_price, min(price) AS min_price
FROM {WATCHED_PRICES} GROUP BY product_id
"""

_ABOVE_AVERAGE = f"(SELECT * FROM {WATCHED_PRICES} JOIN ({PRICE_STATS}) USING (product_id) WHERE price > avg_price)"

ABOVE_AVERAGE_CITIES = f"""
SELECT city_id, count(DISTINCT product_id) AS product_cnt FROM {_ABOVE_AVERAGE} GROUP BY city_id
"""

EXPENSIVE_CITIES = f"(SELECT * FROM {NAMED_CITIES} WHERE city_id IN (SELECT city_id FROM {_ABOVE_AVERAGE}))"


def demographics_sql(cities: str, as_of: str = "2023-03-01") -> str:
    return f"""
    SELECT city AS city_name, count(birth_day) AS user_cnt, {mean_age(as_of)} AS age_avg,
           count(*) FILTER (gender = 1) AS men_cnt, count(*) FILTER (gender = 2) AS women_cnt,
           {divide_hundredths("100 * men_cnt", "user_cnt")}::DOUBLE AS men_share,
           {divide_hundredths("100 * women_cnt", "user_cnt")}::DOUBLE AS women_share
    FROM {cities} JOIN city_map USING (city_id) JOIN {TYPED_PEOPLE} USING (location_id)
    GROUP BY city
    """


def extreme_cities_sql(demographics_query: str) -> str:
    return f"""
    SELECT city_name,
           coalesce(age_avg = max(age_avg) OVER (), false) AS is_oldest,
           coalesce(age_avg = min(age_avg) OVER (), false) AS is_youngest,
           coalesce(men_share = max(men_share) OVER (), false) AS is_most_men,
           coalesce(women_share = max(women_share) OVER (), false) AS is_most_women
    FROM ({demographics_query})
    QUALIFY is_oldest OR is_youngest OR is_most_men OR is_most_women
    """


def price_spread_sql(demographics_query: str) -> str:
    return f"""
    SELECT city AS city_name,
           max(product) FILTER (price = highest) AS most_expensive_product_name,
           min(product) FILTER (price = lowest) AS cheapest_product_name,
           (max(price)::DECIMAL(28, 2) - min(price))::DECIMAL(19, 2) AS price_difference
    FROM (SELECT *, max(price) OVER (PARTITION BY city) AS highest, min(price) OVER (PARTITION BY city) AS lowest
          FROM {NAMED_CITIES} JOIN {WATCHED_PRICES} USING (city_id) JOIN {NAMED_PRODUCTS} USING (product_id)
          WHERE price IS NOT NULL AND city IN (SELECT city_name FROM ({extreme_cities_sql(demographics_query)})))
    GROUP BY city
    HAVING most_expensive_product_name IS NOT NULL OR cheapest_product_name IS NOT NULL
    """


CITY_DEMOGRAPHICS = demographics_sql(EXPENSIVE_CITIES)

EXTREME_CITIES = extreme_cities_sql(CITY_DEMOGRAPHICS)

CITY_PRICE_SPREAD = price_spread_sql(CITY_DEMOGRAPHICS)

PRICES_WITH_AVERAGE_AND_RANGE = f"""
SELECT product_id, city_id, price, avg_price,
       min(price) OVER (PARTITION BY city_id) AS city_min_price,
       max(price) OVER (PARTITION BY city_id) AS city_max_price
FROM {WATCHED_PRICES} JOIN ({PRICE_STATS}) USING (product_id)
"""

STAGE_ROW_COUNTS = f"""
SELECT 'prices' AS stage, count(*) AS row_cnt FROM prices
UNION ALL SELECT 'watchlist_pairs', count(*) FROM prices JOIN watchlist USING (product_id)
UNION ALL SELECT 'watched_prices', count(*) FROM {WATCHED_PRICES}
UNION ALL SELECT 'above_average', count(*) FROM {_ABOVE_AVERAGE}
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'people_in_cities', count(*)
FROM {EXPENSIVE_CITIES} JOIN city_map USING (city_id) JOIN people USING (location_id)
"""

PREVIEW_DEAREST_PRICES = f"""
SELECT (row_number() OVER (ORDER BY price DESC, product_id NULLS LAST, city_id NULLS LAST))::INTEGER AS row_no,
       city_id, product_id, price,
       (SELECT min(city) FROM {NAMED_CITIES} c WHERE c.city_id = p.city_id) AS city_name,
       (SELECT min(product) FROM {NAMED_PRODUCTS} n WHERE n.product_id = p.product_id) AS product_name
FROM {TYPED_PRICES} p WHERE price IS NOT NULL QUALIFY row_no <= 20
"""

CROSSWALK_COVERAGE = """
WITH counted AS (
    SELECT location_id, count(*) AS people_cnt,
           (SELECT count(*) FROM city_map m WHERE m.location_id = p.location_id) AS map_row_cnt,
           (SELECT count(*) FROM city_map m JOIN cities USING (city_id)
            WHERE m.location_id = p.location_id) AS match_cnt
    FROM people p GROUP BY location_id)
SELECT *, CASE WHEN map_row_cnt = 0 THEN 'unmapped' WHEN match_cnt = 0 THEN 'unknown_city'
               WHEN match_cnt = 1 THEN 'single' ELSE 'multiplied' END AS status
FROM counted
"""

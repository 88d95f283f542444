"""DuckDB reference queries for the rental reports."""

from __future__ import annotations

from martworks.sources.sql import (
    CARS,
    CUSTOMERS,
    DOOR_EVENTS,
    FINES,
    JOBS,
    LICENCES,
    RATES,
    RENTALS,
    current_state_sql,
    divide_hundredths,
    total,
)

_RENTAL_PERIODS = f"(SELECT *, start_rent_dttm AS since, end_rent_dttm AS until FROM {RENTALS} WHERE since < until)"
_MAINTENANCE_PERIODS = f"(SELECT *, start_dttm AS since, end_dttm AS until FROM {JOBS} WHERE since < until)"
_RENTAL_MEASURES = f"count(*) AS rent_cnt, count(DISTINCT r.customer_id) AS customer_cnt, {total('cost')} AS revenue"
_OVERLAP_COLUMNS = "greatest(a.since, b.since) AS overlap_from_dttm, least(a.until, b.until) AS overlap_to_dttm"
_CAR_OVERLAP_CONDITION = (
    "a.car_id = b.car_id AND a.since < b.until AND b.since < a.until"
)

REVENUE_BY_BRAND_AND_CATEGORY = f"""
SELECT brand, l.category, {_RENTAL_MEASURES}
FROM {RENTALS} r LEFT JOIN {CARS} USING (car_id)
LEFT JOIN {CUSTOMERS} c ON c.customer_id = r.customer_id LEFT JOIN {LICENCES} l ON l.licence_id = c.licence_id
GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
SELECT ['month_residence', 'month', 'residence', 'total'][grouping(rent_month, residence) + 1] AS level,
       rent_month, residence, {_RENTAL_MEASURES}
FROM (SELECT *, date_trunc('month', start_rent_dttm)::DATE AS rent_month FROM {RENTALS}) r
LEFT JOIN {CUSTOMERS} USING (customer_id)
GROUP BY CUBE (rent_month, residence)
"""

REVENUE_BY_OPENING_PLACE = f"""
SELECT place, count(*) AS opening_cnt, count(DISTINCT rent_id) AS rent_cnt, sum(share) AS revenue
FROM (SELECT place, rent_id, coalesce(cost, 0)::DOUBLE / count(*) OVER (PARTITION BY rent_id) AS share
      FROM {DOOR_EVENTS} JOIN {RENTALS} USING (rent_id) WHERE opened_or_closed = 'opened')
GROUP BY place
"""

CAR_PROFITABILITY = f"""
SELECT *, (revenue - maintenance_cost)::DECIMAL(28, 2) AS margin,
       (rank() OVER (PARTITION BY brand ORDER BY revenue - maintenance_cost DESC))::INTEGER AS brand_rank
FROM (SELECT car_id, brand,
             (SELECT count(*) FROM {RENTALS} r WHERE r.car_id = c.car_id) AS rent_cnt,
             (SELECT {total("cost")} FROM {RENTALS} r WHERE r.car_id = c.car_id) AS revenue,
             (SELECT count(*) FROM {JOBS} j WHERE j.car_id = c.car_id) AS maintenance_cnt,
             (SELECT {total("cost")} FROM {JOBS} j WHERE j.car_id = c.car_id) AS maintenance_cost
      FROM {CARS} c)
"""

RENT_RATE_AS_OF = f"""
SELECT rent_id, r.car_id, start_rent_dttm, valid_from_dttm, cost_per_hour
FROM {RENTALS} r LEFT JOIN {RATES} v
    ON r.car_id = v.car_id AND valid_from_dttm <= start_rent_dttm
    AND start_rent_dttm < coalesce(valid_to_dttm, 'infinity')
"""

RENT_BILLING_AUDIT = f"""
WITH pieces AS (
    SELECT rent_id, cost, epoch_us(until) - epoch_us(since) AS length,
           coalesce(cost_per_hour::DECIMAL(28, 2) * 100, 0)::HUGEINT AS cents,
           if(cost_per_hour IS NULL, 0,
              epoch_us(least(until, valid_to_dttm)) - epoch_us(greatest(since, valid_from_dttm))) AS micros
    FROM {_RENTAL_PERIODS} r LEFT JOIN {RATES} v
        ON r.car_id = v.car_id AND valid_from_dttm < until AND since < coalesce(valid_to_dttm, 'infinity'))
SELECT rent_id, cost, {divide_hundredths("sum(cents * micros)", "3600000000")}::DECIMAL(28, 2) AS rated_cost,
       (length - sum(micros)) / 3600000000 AS unrated_hours, (cost - rated_cost)::DECIMAL(28, 2) AS difference
FROM pieces GROUP BY rent_id, cost, length
"""

RENT_MAINTENANCE_OVERLAPS = f"""
SELECT rent_id, maintenance_id, a.car_id, {_OVERLAP_COLUMNS} FROM {_RENTAL_PERIODS} a JOIN {_MAINTENANCE_PERIODS} b ON {_CAR_OVERLAP_CONDITION}
"""

DOUBLE_BOOKED_RENTALS = f"""
SELECT a.rent_id, b.rent_id AS other_rent_id, a.car_id, {_OVERLAP_COLUMNS}
FROM {_RENTAL_PERIODS} a JOIN {_RENTAL_PERIODS} b ON {_CAR_OVERLAP_CONDITION} AND a.rent_id < b.rent_id
"""

FLEET_UTILIZATION = f"""
WITH uses AS (
    SELECT car_id, true AS rented, since, until FROM {_RENTAL_PERIODS}
    UNION ALL SELECT car_id, false, since, until FROM {_MAINTENANCE_PERIODS}),
monthly AS (
    SELECT *, unnest(range(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS month
    FROM uses WHERE car_id IS NOT NULL),
steps AS (
    SELECT car_id, rented, month, greatest(since, month) AS moment, 1 AS step FROM monthly
    UNION ALL SELECT car_id, rented, month, least(until, month + INTERVAL 1 MONTH), -1 FROM monthly),
stretches AS (
    SELECT *, sum(step) OVER in_time AS running, epoch_us(lead(moment) OVER in_time) - epoch_us(moment) AS micros
    FROM steps WINDOW in_time AS (PARTITION BY car_id, rented, month ORDER BY moment))
SELECT car_id, month::DATE AS month_start, sum(if(rented, micros, 0)) / 3600000000 AS rented_hours,
       sum(if(rented, 0, micros)) / 3600000000 AS maintenance_hours,
       rented_hours / date_diff('hour', month, month + INTERVAL 1 MONTH) AS utilization
FROM stretches WHERE running > 0 GROUP BY car_id, month
"""

PEAK_CONCURRENT_RENTALS = f"""
WITH steps AS (
    SELECT since AS moment, 1 AS step FROM {_RENTAL_PERIODS} UNION ALL SELECT until, -1 FROM {_RENTAL_PERIODS}
    UNION ALL SELECT unnest(range(date_trunc('day', min(since)), max(until), INTERVAL 1 DAY)), 0 FROM {_RENTAL_PERIODS}),
levels AS (SELECT DISTINCT moment, (sum(step) OVER (ORDER BY moment))::BIGINT AS running FROM steps)
SELECT moment::DATE AS rent_date, running AS peak_cnt, moment AS peak_dttm FROM levels WHERE running > 0
QUALIFY row_number() OVER (PARTITION BY rent_date ORDER BY running DESC, moment) = 1
"""

RENTS_OUTSIDE_LICENCE = f"""
WITH held AS (
    SELECT DISTINCT f.customer_id, licence_id, l.licence_from_dttm, l.licence_to_dttm
    FROM customer_feed f JOIN {LICENCES} l USING (licence_id))
SELECT rent_id, customer_id, start_rent_dttm, end_rent_dttm,
       (SELECT count(*) FROM held WHERE held.customer_id = r.customer_id) AS licence_cnt
FROM {_RENTAL_PERIODS} r
WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.customer_id = r.customer_id AND licence_from_dttm <= since
                  AND until <= coalesce(licence_to_dttm, 'infinity'))
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH rentals AS (
    SELECT *, date_trunc('month', min(start_rent_dttm) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {RENTALS} WHERE customer_id IS NOT NULL AND start_rent_dttm IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM rentals GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, start_rent_dttm)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customer_cnt, customer_cnt / size AS retention, {total("cost")} AS revenue
FROM rentals JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, size
"""

ACTIVE_CUSTOMERS_DAILY = """
WITH changes AS (SELECT *, changed_dttm::DATE AS day FROM customer_feed WHERE customer_id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date FROM changes),
states AS (
    SELECT report_date, customer_id, arg_max(coalesce(is_active, false), (changed_dttm, record_id)) AS active
    FROM days JOIN changes ON day <= report_date GROUP BY ALL),
compared AS (SELECT *, lag(active, 1, false) OVER (PARTITION BY customer_id ORDER BY report_date) AS was FROM states)
SELECT report_date, count(*) FILTER (active) AS active_cnt, count(*) FILTER (active AND NOT was) AS gained_cnt,
       count(*) FILTER (was AND NOT active) AS lost_cnt
FROM compared GROUP BY report_date
"""

FINES_TO_RENTALS = f"""
SELECT fine_id, f.customer_id, count(rent_id) OVER (PARTITION BY fine_id) AS candidate_cnt, rent_id, car_id
FROM {FINES} f LEFT JOIN {RENTALS} r
    ON f.customer_id = r.customer_id AND start_rent_dttm <= fixed_dttm AND fixed_dttm < end_rent_dttm
QUALIFY row_number() OVER (PARTITION BY fine_id ORDER BY start_rent_dttm DESC, rent_id DESC) = 1
"""

UNPAID_FINES_AGING = f"""
SELECT customer_id, count(*) AS fine_cnt, {total("if(age <= 30, cost, 0)")} AS due_30,
       {total("if(age > 30 AND age <= 90, cost, 0)")} AS due_90, {total("if(age > 90, cost, 0)")} AS due_older,
       {total("if(age IS NULL, cost, 0)")} AS due_undated
FROM (SELECT *, DATE '2023-03-01' - fixed_dttm::DATE AS age
      FROM {current_state_sql("(SELECT * FROM fine_feed WHERE load_dttm < TIMESTAMP '2023-03-01')", "fine_id")})
WHERE NOT coalesce(is_paid, false) GROUP BY customer_id
"""

TRIP_FLOWS = f"""
SELECT a.place AS from_place, b.place AS to_place, count(*) AS trip_cnt,
       avg(epoch_us(b.changed_dttm) - epoch_us(a.changed_dttm)) / 60000000 AS avg_minutes
FROM (SELECT * FROM door_feed WHERE opened_or_closed = 'opened'
      QUALIFY row_number() OVER (PARTITION BY rent_id ORDER BY changed_dttm, record_id) = 1) a
JOIN {current_state_sql("(SELECT * FROM door_feed WHERE opened_or_closed = 'closed')", "rent_id")} b USING (rent_id)
WHERE a.changed_dttm < b.changed_dttm AND a.place IS NOT NULL AND b.place IS NOT NULL
GROUP BY ALL
"""

REVENUE_RESTATEMENTS = f"""
WITH closes AS (
    SELECT close_month, lead(close_month) OVER (ORDER BY close_month) AS next_close
    FROM (SELECT DISTINCT date_trunc('month', load_dttm)::DATE AS close_month FROM rent_feed)),
known AS (
    SELECT close_month, next_close, date_trunc('month', start_rent_dttm)::DATE AS rent_month, cost
    FROM closes JOIN rent_feed ON date_trunc('month', load_dttm) <= close_month WHERE rent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY close_month, rent_id ORDER BY changed_dttm DESC, record_id DESC) = 1)
SELECT close_month, rent_month, count(*) FILTER (sign = 1) AS rent_cnt, {total("cost * (sign = 1)::INT")} AS revenue,
       sum(sign)::BIGINT AS rent_cnt_change, {total("cost * sign")} AS revenue_change
FROM (SELECT close_month, rent_month, cost::DECIMAL(28, 2) AS cost, 1 AS sign FROM known
      UNION ALL SELECT next_close, rent_month, cost, -1 FROM known WHERE next_close IS NOT NULL)
GROUP BY close_month, rent_month
"""

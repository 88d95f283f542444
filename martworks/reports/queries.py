"""Entry points that build rental reports from a folder of feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martworks.reports import (
    billing,
    customers,
    fines,
    fleet,
    restatements,
    revenue,
    trips,
)
from martworks.sources.dataset import Dataset

DEFAULT_REPORT_DATE = date(2023, 3, 1)


def revenue_by_brand_and_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rental revenue by car brand and customer licence category."""
    return revenue.aggregate_by_brand_and_category(
        *Dataset(spark, folder).tables("rent_feed", "car_feed", "customer_feed")
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rentals, customers and revenue by month and customer residence, with all subtotals."""
    return revenue.aggregate_by_month_and_residence(
        *Dataset(spark, folder).tables("rent_feed", "customer_feed")
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue as of each load month's close, with restatements from late-arriving and corrected rentals."""
    return restatements.compute_restatements(Dataset(spark, folder).table("rent_feed"))


def revenue_by_opening_place(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by door-open location without double-counting rentals."""
    return revenue.aggregate_by_opening_place(
        *Dataset(spark, folder).tables("rent_feed", "door_feed")
    )


def car_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each car's revenue with its maintenance costs and rank it within its brand."""
    return revenue.car_profitability(
        *Dataset(spark, folder).tables("car_feed", "rent_feed", "maintenance_feed")
    )


def rent_rate_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rental with its car's hourly rate as of the rental start."""
    return billing.get_rate_at_rental_start(
        *Dataset(spark, folder).tables("rent_feed", "car_feed")
    )


def rent_billing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each completed rental's charge with its cost at the rates in effect during the rental."""
    return billing.audit_billing(
        *Dataset(spark, folder).tables("rent_feed", "car_feed")
    )


def rent_maintenance_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find rentals that overlap a maintenance job on the same car."""
    return fleet.find_rentals_during_maintenance(
        *Dataset(spark, folder).tables("rent_feed", "maintenance_feed")
    )


def double_booked_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of overlapping rentals of the same car."""
    return fleet.find_double_bookings(Dataset(spark, folder).table("rent_feed"))


def fleet_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rented and maintenance hours by car and month."""
    return fleet.utilization(
        *Dataset(spark, folder).tables("rent_feed", "maintenance_feed")
    )


def peak_concurrent_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak number of concurrent rentals for fleet capacity planning."""
    return fleet.compute_peak_concurrency(Dataset(spark, folder).table("rent_feed"))


def rents_outside_licence(spark: SparkSession, folder: str) -> DataFrame:
    """Find completed rentals not fully covered by any one of the customer's licences."""
    return customers.find_rentals_outside_licence(
        *Dataset(spark, folder).tables("rent_feed", "customer_feed")
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first rental month."""
    return customers.compute_cohort_retention(Dataset(spark, folder).table("rent_feed"))


def active_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of active, gained and lost customers."""
    return customers.count_daily_active_customers(
        Dataset(spark, folder).table("customer_feed")
    )


def fines_to_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Match each fine to the customer's active rental and car at the time of the offence."""
    return fines.match_fines_to_rentals(
        *Dataset(spark, folder).tables("fine_feed", "rent_feed")
    )


def unpaid_fines_aging(
    spark: SparkSession, folder: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Sum each customer's unpaid fines by aging bucket, using records loaded before the report date."""
    return fines.compute_unpaid_aging(
        Dataset(spark, folder).table("fine_feed"), report_date
    )


def trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips by pickup and drop-off location."""
    return trips.flows(Dataset(spark, folder).table("door_feed"))


def place_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate where cars accumulate over many trips, for fleet rebalancing."""
    return trips.compute_fleet_drift(trip_flows(spark, folder))

"""End-to-end star and vault loads from a folder of feeds into fresh scratch directories."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from martworks.operators.rows import union_all
from martworks.plans.star import load_star, count_star_rows
from martworks.plans.vault import load_vault, count_vault_rows, roll_back_deliveries
from martworks.sources.catalog import register_stored_tables
from martworks.sources.dataset import DEFAULT_CUTOFF, Dataset, split_into_batches
from martworks.sources.scratch import materialize, scratch_path
from martworks.star.model import CLOSINGS, Star
from martworks.star.reading import join_dimensions, join_through_bridge
from martworks.vault.model import TABLES, DeliveryRollback
from martworks.vault.queries import DEFAULT_RATE_TIME
from martworks.vault.to_star import publish_star
from martworks.vault.withdrawals import summarize_changes

DEFAULT_WITHDRAWAL = DeliveryRollback(
    "backfill", datetime(2023, 2, 1), datetime(2023, 3, 1)
)

# Pre-aggregate rentals by customer so that corporate accounts do not skew the joins.
REVENUE_BY_LICENCE_CATEGORY = """
SELECT category, sum(rent_cnt) AS rent_cnt, count_if(rentals.customer_id != -1) AS customer_cnt,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM (SELECT customer_id, count(*) AS rent_cnt, sum(cost) AS revenue FROM {star}.fct_rent GROUP BY customer_id) rentals
LEFT JOIN {star}.dim_customer customers ON customers.customer_id = rentals.customer_id AND customers.customer_id != -1
LEFT JOIN {star}.dim_licence USING (licence_id)
GROUP BY category
"""


def _load_scratch_star(spark: SparkSession, folder: str) -> Star:
    return load_star(
        spark, Dataset(spark, folder).feeds(), scratch_path(spark, "star"), batch="all"
    )


def star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole dimensional model, and count the rows of its ten stored tables."""
    return count_star_rows(_load_scratch_star(spark, folder))


def star_incremental_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the star schema up to the cutoff, merge the remaining records, and return the fact table."""
    output_path = scratch_path(spark, "star")
    initial_feeds, incremental_feeds = split_into_batches(
        Dataset(spark, folder).feeds(), [cutoff]
    ).values()
    load_star(spark, initial_feeds, output_path, batch="initial")
    return join_dimensions(
        load_star(spark, incremental_feeds, output_path, batch="increment")
    )


def star_revenue_by_closing_place(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue from the star schema by door-close location, car brand and licence category."""
    star = _load_scratch_star(spark, folder)
    return (
        join_through_bridge(star, join_dimensions(star, "car", "licence"), CLOSINGS)
        .groupBy("place", "car.brand", "licence.category")
        .agg(
            count("*").alias("closing_cnt"),
            expr("sum(coalesce(cost, 0) * weight) AS revenue"),
        )
    )


def vault_load(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load the whole vault up to the cutoff and then the rest, and count the rows of its 18 stored tables."""
    output_path = scratch_path(spark, "vault")
    initial_feeds, incremental_feeds = split_into_batches(
        Dataset(spark, folder).feeds(), [cutoff]
    ).values()
    load_vault(spark, initial_feeds, output_path, batch="initial", link_histories=False)
    return count_vault_rows(
        load_vault(
            spark,
            incremental_feeds,
            output_path,
            batch="increment",
            link_histories=False,
        )
    )


def vault_delivery_rollback(
    spark: SparkSession, folder: str, withdrawal: DeliveryRollback = DEFAULT_WITHDRAWAL
) -> DataFrame:
    """Load the vault, roll back faulty deliveries, and summarize the changes to each of its 18 tables."""
    feeds = Dataset(spark, folder).feeds()
    vault = load_vault(
        spark, feeds, scratch_path(spark, "vault"), batch="all", verify=False
    )
    tables_before = {spec: vault.read(spec) for spec in TABLES}
    return summarize_changes(
        tables_before, roll_back_deliveries(spark, feeds, vault.folder, withdrawal)
    )


def warehouse_sql_report(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Query the vault-derived star with Spark SQL for revenue by licence category after each of two loads."""
    database = f"warehouse_{uuid4().hex}"
    location = scratch_path(spark, "database")
    vault_folder = scratch_path(spark, "vault")
    star = Star(spark, scratch_path(spark, "star"))
    reports = []
    for batch_no, (batch, feeds) in enumerate(
        split_into_batches(Dataset(spark, folder).feeds(), [cutoff]).items(), 1
    ):
        publish_star(
            load_vault(spark, feeds, vault_folder, batch), star, DEFAULT_RATE_TIME
        )
        for tables_folder in (vault_folder, star.folder):
            register_stored_tables(
                spark, tables=tables_folder, database=database, location=location
            )
        report_df = spark.sql(REVENUE_BY_LICENCE_CATEGORY.format(star=database))
        reports.append(
            materialize(report_df.select(lit(batch_no).alias("batch_no"), "*"))
        )
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return union_all(reports)

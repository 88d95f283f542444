"""Register the people files as a SQL table and build the birthday report from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.sources.catalog import register_database, register_tsv_table
from martworks.sources.files import require_no_path_overlap
from martworks.sources.schemas import PEOPLE

_BIRTHDAYS_BY_MONTH = """
    SELECT month(date_from_unix_date(birth_day)) AS month, count(*) AS cnt
    FROM {people}
    GROUP BY ALL
    ORDER BY month NULLS FIRST
"""


def register_people_table(
    spark: SparkSession, *, database: str, location: str, people: str
) -> str:
    """Register ``<database>.people`` as an external table over the ``people`` directory and return its quoted name.

    The files must be outside the database's ``location``; otherwise dropping the database would delete them.
    """
    require_no_path_overlap(spark, location, [people])
    register_database(spark, database, location)
    return register_tsv_table(spark, database, "people", PEOPLE, people)


def birthdays_by_month(
    spark: SparkSession, *, database: str, location: str, people: str
) -> DataFrame:
    """Count people by birth month, ordered by month. Unknown birth dates sort first, as a null month."""
    table = register_people_table(
        spark, database=database, location=location, people=people
    )
    return spark.sql(_BIRTHDAYS_BY_MONTH.format(people=table))

"""Command-line interface with one subcommand per job and options generated from the job's keyword arguments."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martworks.catalogue import QUERIES
from martworks.marts import birthdays, ingest, jobs
from martworks.plans.marts import publish_marts_at_once, refresh_marts
from martworks.plans.star import load_star, count_star_rows
from martworks.plans.vault import load_vault, count_vault_rows, roll_back_deliveries
from martworks.session import build_session
from martworks.sources.catalog import register_stored_tables, qualified
from martworks.sources.dataset import Dataset
from martworks.sources.files import require_no_path_overlap
from martworks.sources.table import Table
from martworks.star.model import Star
from martworks.streaming import doors, marts, pickups, rentals
from martworks.vault.model import Vault, DeliveryRollback
from martworks.vault.to_star import publish_star


def load_star_batch(
    spark: SparkSession, *, feeds: str, output: str, batch: str
) -> DataFrame:
    """Load the six feeds from a directory into the star schema. Reuse the batch name to resume an interrupted load."""
    require_no_path_overlap(spark, output, [feeds])
    return count_star_rows(
        load_star(spark, Dataset(spark, feeds).feeds(), output, batch)
    )


def load_vault_batch(
    spark: SparkSession, *, feeds: str, output: str, batch: str
) -> DataFrame:
    """Load the six feeds from a directory into the vault. Reuse the batch name to resume an interrupted load."""
    require_no_path_overlap(spark, output, [feeds])
    return count_vault_rows(
        load_vault(spark, Dataset(spark, feeds).feeds(), output, batch)
    )


def withdraw_from_vault(
    spark: SparkSession,
    *,
    feeds: str,
    vault: str,
    source: str,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Roll back one source's vault loads within a time range. The feeds must contain all records loaded so far."""
    require_no_path_overlap(spark, vault, [feeds])
    rollback = DeliveryRollback(source, since, until)
    return count_vault_rows(
        roll_back_deliveries(spark, Dataset(spark, feeds).feeds(), vault, rollback)
    )


def derive_star(
    spark: SparkSession, *, vault: str, output: str, rates_at: datetime
) -> DataFrame:
    """Overwrite the star schema tables with tables derived from the vault."""
    require_no_path_overlap(spark, output, [vault])
    publish_star(Vault(spark, vault), Star(spark, output), rates_at)
    return count_star_rows(Star(spark, output))


def run_sql(
    spark: SparkSession, *, tables: str, database: str, location: str, statement: str
) -> DataFrame:
    """Declare the stored tables of a folder in a database at the location, and run a SQL statement on them."""
    register_stored_tables(spark, tables=tables, database=database, location=location)
    spark.sql(f"USE {qualified(database)}")
    return spark.sql(statement)


def compact_table(spark: SparkSession, *, table: str) -> None:
    """Compact the small files created by appends to a stored table."""
    Table(spark, table).compact()


def list_unused_paths(spark: SparkSession, *, table: str) -> str:
    """List the paths a stored table no longer needs. They are safe to delete while no job is using the table."""
    return "\n".join(Table(spark, table).unused_paths())


def run_query(
    spark: SparkSession, *, name: str, tables: str, output: str | None = None
) -> DataFrame | None:
    """Run a query on a directory of input tables. Preview the result, or write it to a new Parquet directory."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name}; the queries are {', '.join(sorted(QUERIES))}"
        )
    df = QUERIES[name](spark, tables)
    return df.write.parquet(output) if output else df


COMMANDS: Mapping[str, Callable[..., Any]] = {
    "price-stats": jobs.publish_price_stats,
    "city-demographics": jobs.publish_city_demographics,
    "city-price-spread": jobs.publish_city_price_spread,
    "refresh-marts": refresh_marts,
    "publish-marts": publish_marts_at_once,
    "ingest": ingest.ingest,
    "birthdays": birthdays.birthdays_by_month,
    "load-star": load_star_batch,
    "load-vault": load_vault_batch,
    "withdraw": withdraw_from_vault,
    "derive-star": derive_star,
    "sql": run_sql,
    "compact": compact_table,
    "unused-paths": list_unused_paths,
    "query": run_query,
    "follow-price-stats": marts.follow_price_stats,
    "follow-city-demographics": marts.follow_city_demographics,
    "follow-rentals": rentals.follow_rentals,
    "follow-rent-links": rentals.follow_rent_links,
    "follow-door-counts": doors.follow_door_counts,
    "follow-open-cars": doors.follow_open_cars,
    "follow-pickups": pickups.follow_pickups,
}


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM]"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
}


def _iter_cli_parameters(
    target: Callable[..., Any],
) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield ``(parameter, type)`` for each parameter annotated with a supported option type or a dataclass."""
    hints = get_type_hints(target)
    for parameter in inspect.signature(target).parameters.values():
        hint = hints[parameter.name]
        param_type = next(iter(get_args(hint)), hint)
        if param_type in _ARGPARSE_KWARGS_BY_TYPE or dataclasses.is_dataclass(
            param_type
        ):
            yield parameter, param_type


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    for parameter, param_type in _iter_cli_parameters(target):
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        else:
            option_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **option_kwargs,
                **_ARGPARSE_KWARGS_BY_TYPE[param_type],
            )


def _build_kwargs(
    target: Callable[..., Any], options: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        parameter.name: (
            param_type(**_build_kwargs(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else options[parameter.name]
        )
        for parameter, param_type in _iter_cli_parameters(target)
    }


def _report_result(result: Any) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, Mapping):
        for name, value in result.items():
            print(f"{name}:", end="\n" if isinstance(value, DataFrame) else " ")
            _report_result(value)
    elif result is not None:
        print(result)


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable[..., Any]] = COMMANDS,
    program: str = "martworks",
) -> None:
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run a job on Spark. @FILE reads options from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("martworks").setLevel(logging.INFO)
    job = commands[options["command"]]
    _report_result(job(build_session(), **_build_kwargs(job, options)))

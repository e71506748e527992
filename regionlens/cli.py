"""The command line: ``python -m regionlens --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from regionlens.functions.times import now
from regionlens.plans import routes
from regionlens.plans.analysis import analyse, analyse_published
from regionlens.plans.folders import Folders
from regionlens.plans.replay import replay
from regionlens.plans.transformation import transform, write_processed
from regionlens.reports.exports import Export, export_table
from regionlens.runtime.session import get_session
from regionlens.schemas import DEFAULT_VINTAGE, RAW_OBSERVATIONS_SCHEMA, Vintage
from regionlens.sources.jdbc import Database
from regionlens.sources.json_files import read_bundle_files, read_payload_files
from regionlens.sources.service import Service
from regionlens.sources.tables import FEED_TABLES, read_raw_records, read_table
from regionlens.streaming.deliveries import read_parquet_stream
from regionlens.streaming.feeds import upsert_fact_measures
from regionlens.warehouse.backfill import backfill
from regionlens.warehouse.publish import publish
from regionlens.warehouse.reprofile import reprofile
from regionlens.warehouse.store import Warehouse

QUERY_MODULES = (
    "jobs",
    "extraction",
    "cleaning",
    "warehouse",
    "reports",
    "charts",
    "analysis",
    "clustering",
    "streaming",
)
REPLAYED_FACTS = "replayed_facts"
CREDENTIAL_ENV_VARS = {
    "user": "REGIONLENS_DB_USER",
    "password": "REGIONLENS_DB_PASSWORD",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of :mod:`regionlens.queries` that give a table, by name."""
    modules = [
        importlib.import_module(f"regionlens.queries.{name}") for name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("regionlens").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "regionlens", description="Population and GDP indicators."
    )
    commands = parser.add_subparsers(required=True)

    def add(action: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.set_defaults(command=action)
        return command

    def add_job(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        job = add(action)
        job.add_argument(
            "out", type=Folders.under, help="folder for the warehouse and all outputs"
        )
        return job

    run = add_job(_run)
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", help="folder with the four landed raw_*.parquet tables"
    )
    source.add_argument("--service", help="base address of the statistics service")
    run.add_argument(
        "--localities", help="base address of the two lists, if it differs"
    )
    run.add_argument("--run-id", type=int, help="id of a stopped run to resume")
    run.add_argument(
        "--population-year", type=int, default=DEFAULT_VINTAGE.ano_populacao
    )
    run.add_argument("--gdp-year", type=int, default=DEFAULT_VINTAGE.ano_pib)
    run.add_argument("--no-charts", action="store_true", help="write no chart tables")
    target = run.add_mutually_exclusive_group()
    target.add_argument("--files-only", action="store_true", help="load no warehouse")
    target.add_argument(
        "--jdbc-url", help="also publish the warehouse to this database"
    )

    years = add_job(_backfill)
    years.add_argument(
        "data", help="folder with raw_population.parquet and raw_gdp.parquet"
    )
    years.add_argument("--run-id", type=int, help="id of a stopped backfill to resume")

    follow = add_job(_follow)
    follow.add_argument(
        "inboxes", nargs=2, help="folders where population and GDP files arrive"
    )
    follow.add_argument(
        "--once", action="store_true", help="stop when nothing more has arrived"
    )

    add_job(_transform).add_argument(
        "archive", help="raw zone, or extract_all_*.json files"
    )
    add_job(_replay).add_argument(
        "archive", help="raw zone, or a JSON file for each payload"
    )
    add_job(_reprofile)
    add_job(_analyse).add_argument(
        "--jdbc-url", help="read this database, not the warehouse"
    )

    query = add(_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data", help="folder of Parquet tables")

    sql = add(_sql)
    sql.add_argument(
        "warehouse", help="folder of a warehouse, or JDBC URL of a published one"
    )
    sql.add_argument("statement")

    for command in (query, sql):
        command.add_argument(
            "--save", help="write the whole result to this new Parquet table"
        )
    add(_list)
    return parser


def _run(options: argparse.Namespace) -> None:
    """Take one vintage from its source to the reports."""
    spark = get_session("regionlens run")
    folders = options.out
    run_id = _resolve_run_id(options)
    settings = {
        "vintage": Vintage(options.population_year, options.gdp_year),
        "route": routes.Route.FILE if options.files_only else routes.Route.WAREHOUSE,
        "charts": not options.no_charts,
    }
    if options.service:
        service = Service(options.service, localities_url=options.localities)
        result = routes.run_from_service(spark, service, folders, run_id, **settings)
    else:
        raw = read_raw_records(spark, options.data)
        result = routes.run(raw, folders, load_id=str(run_id), **settings)
    if options.jdbc_url:
        publish(result.tables, _connect_database(spark, options.jdbc_url))
    _print_exports(result.exports.values())


def _backfill(options: argparse.Namespace) -> None:
    """Load the measures of every year on hand, then rank and cluster the changed vintages."""
    warehouse = Warehouse(get_session("regionlens backfill"), options.out.warehouse)
    feeds = [read_table(warehouse.spark, options.data, name) for name in FEED_TABLES]
    backfill(warehouse, *feeds, now(), str(_resolve_run_id(options)))
    _reprofile(options)


def _follow(options: argparse.Namespace) -> None:
    """Keep the facts' measures current while Parquet files of raw records arrive."""
    warehouse = Warehouse(get_session("regionlens follow"), options.out.warehouse)
    feeds = [
        read_parquet_stream(warehouse.spark, inbox, RAW_OBSERVATIONS_SCHEMA)
        for inbox in options.inboxes
    ]
    job = upsert_fact_measures(*feeds, warehouse)
    if options.once:
        job = job.trigger(availableNow=True)
    job.start(
        checkpointLocation=f"{warehouse.facts.folder}/progress"
    ).awaitTermination()


def _transform(options: argparse.Namespace) -> None:
    """Turn saved bundles into processed tables."""
    tables, _ = transform(
        read_bundle_files(get_session("regionlens transform"), options.archive)
    )
    _print_exports(write_processed(tables, options.out.processed))


def _replay(options: argparse.Namespace) -> None:
    """Rebuild the ranked facts of every vintage from saved payloads."""
    archive = read_payload_files(get_session("regionlens replay"), options.archive)
    facts = replay(archive, f"{options.out.warehouse}/{REPLAYED_FACTS}")
    _print_exports([export_table(facts, options.out.exports, REPLAYED_FACTS)])


def _reprofile(options: argparse.Namespace) -> None:
    """Rank and cluster the warehouse's vintages whose measures have changed."""
    for vintage in reprofile(
        Warehouse(get_session("regionlens reprofile"), options.out.warehouse)
    ):
        print(f"profiled {vintage.ano_populacao}/{vintage.ano_pib}")


def _analyse(options: argparse.Namespace) -> None:
    """Export the warehouse's overviews, reports and chart tables."""
    spark = get_session("regionlens analyse")
    folders = options.out
    if options.jdbc_url:
        result = analyse_published(
            _connect_database(spark, options.jdbc_url), folders.exports
        )
    else:
        result = analyse(Warehouse(spark, folders.warehouse).read(), folders.exports)
    _print_exports(result.exports.values())


def _query(options: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    spark = get_session(f"regionlens {options.name}")
    _write_or_show(discover_queries()[options.name](spark, options.data), options.save)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL on a warehouse, or a query in its own dialect on a database."""
    spark = get_session("regionlens sql")
    if options.warehouse.startswith("jdbc:"):
        rows = _connect_database(spark, options.warehouse).read_query(options.statement)
    else:
        rows = Warehouse(spark, options.warehouse).sql(options.statement)
    _write_or_show(rows, options.save)


def _list(_: argparse.Namespace) -> None:
    """Name the queries, each with its purpose."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _connect_database(spark: SparkSession, url: str) -> Database:
    login = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, login)


def _resolve_run_id(options: argparse.Namespace) -> int:
    run_id = time.time_ns() // 1000 if options.run_id is None else options.run_id
    print(f"run id: {run_id}")
    return run_id


def _print_exports(exports: Iterable[Export]) -> None:
    for export in exports:
        print(f"{export.name}: {export.path}")


def _write_or_show(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        rows.show(truncate=False)

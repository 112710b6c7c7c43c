"""Run the refresh or one of its stages, look after a warehouse, or run a ready-made query."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.errors import DataError
from ledgerspark.plans.bronze import ingest
from ledgerspark.plans.gate import DEFAULT_SUITES, validate
from ledgerspark.plans.gold import register_star_snapshot, register_models, transform
from ledgerspark.plans.inventory import table_inventory
from ledgerspark.plans.model_tests import DECLARED_TESTS, run_model_tests
from ledgerspark.plans.refresh import refresh
from ledgerspark.plans.silver import process
from ledgerspark.quality.checks import Suites
from ledgerspark.quality.rules import read_suites
from ledgerspark.ready_made import discover_queries
from ledgerspark.sources.landing import read_landed_responses
from ledgerspark.sources.pages import PageSource, page_source_from_log
from ledgerspark.sources.rest import ADDRESS_SCHEMA, PagedService, live_source
from ledgerspark.sources.tables import NoVersionError, Table, TableSet
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.statements import STATEMENT_NAMES
from ledgerspark.streaming.job import BATCH_BYTES
from ledgerspark.streaming.queries import STREAM_JOBS

log = logging.getLogger("ledgerspark")

Command = Callable[[SparkSession, Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it refused its data or found none."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("ledgerspark").getOrCreate()
    try:
        options.command(spark, options)
    except (DataError, NoVersionError) as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, process, validate and transform in order."""
    refresh(
        _get_warehouse(spark, options),
        _source(spark, options),
        options.years,
        suites=_load_suites(spark, options),
        tests=DECLARED_TESTS if options.test else None,
        stated_grain=options.stated_grain,
        resume=options.resume,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Land API pages as Bronze tables."""
    ingest(
        _get_warehouse(spark, options),
        _source(spark, options),
        options.endpoints,
        options.years,
    )


def _process(spark: SparkSession, options: Namespace) -> None:
    """Clean the Bronze tables into Silver."""
    process(_get_warehouse(spark, options), options.stated_grain)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Run the quality gate on the Silver tables."""
    validate(_get_warehouse(spark, options), _load_suites(spark, options))


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Build the views and the star schema from Silver."""
    transform(_get_warehouse(spark, options), options.stated_grain)


def _test(spark: SparkSession, options: Namespace) -> None:
    """Run the declared tests on the built models."""
    run_model_tests(_get_warehouse(spark, options))


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the rows and totals of the committed tables."""
    _write_or_show(table_inventory(_get_warehouse(spark, options)), options)


def _history(spark: SparkSession, options: Namespace) -> None:
    """List the versions of a table."""
    for version in _resolve_table(spark, options).history():
        print(version.number, version.committed_at, version.operation, version.labels)


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Make an earlier version of a table current again."""
    _resolve_table(spark, options).rollback(options.version)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a table that its newest versions do not need."""
    for folder in _resolve_table(spark, options).unused_folders(options.keep):
        print(folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Let a streaming job catch up on the new Parquet files of a folder."""
    job = STREAM_JOBS[options.job](_get_warehouse(spark, options))
    schema = spark.read.parquet(options.folder, recursiveFileLookup=True).schema
    job.catch_up(options.folder, schema, options.batch_bytes)
    _write_or_show(job.read(), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the models, such as marts.fct_revenue, in SQL."""
    register_models(_get_warehouse(spark, options))
    for version in options.pin:
        register_star_snapshot(_get_warehouse(spark, options), version)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(discover_queries()[options.name](spark, options.data_dir), options)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema_prefix)


def _resolve_table(spark: SparkSession, options: Namespace) -> Table | TableSet:
    warehouse = _get_warehouse(spark, options)
    layer, _, name = options.table.partition("/")
    return warehouse.gold() if layer == "gold" else warehouse.table(layer, name)


def _source(spark: SparkSession, options: Namespace) -> PageSource:
    if options.responses:
        return page_source_from_log(spark.read.parquet(options.responses))
    if options.landed:
        return page_source_from_log(read_landed_responses(spark, options.landed))
    addresses = spark.read.csv(
        options.services, ADDRESS_SCHEMA, header=True, enforceSchema=False
    )
    return live_source(addresses, PagedService(page_size=options.page_size))


def _load_suites(spark: SparkSession, options: Namespace) -> Suites:
    return (
        read_suites(spark.read.parquet(options.rules))
        if options.rules
        else DEFAULT_SUITES
    )


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def _build_parser() -> ArgumentParser:
    place, pages, grain, rules, table, output = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    place.add_argument("warehouse", help="the warehouse folder")
    place.add_argument(
        "--schema-prefix", default="", help="put before the names of SQL schemas"
    )
    origin = pages.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--services", help="a CSV file of source_name, endpoint, url to fetch from"
    )
    origin.add_argument("--responses", help="a Parquet log of responses")
    origin.add_argument("--landed", help="a folder of responses as JSON lines")
    pages.add_argument(
        "--years", type=int, nargs="+", required=True, help="the years to ask for"
    )
    pages.add_argument("--page-size", type=int, default=PagedService.page_size)
    grain.add_argument("--stated-grain", action="store_true", help="keep every period")
    rules.add_argument(
        "--rules", help="a Parquet table of rules to use as the quality gate"
    )
    table.add_argument(
        "table", help="such as silver/outlays, or gold for the whole star schema"
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")

    parser = ArgumentParser(prog="ledgerspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        added = commands.add_parser(name, help=about, description=about, parents=shared)
        added.set_defaults(command=command)
        return added

    run = add(_refresh, place, pages, grain, rules)
    run.add_argument(
        "--resume", action="store_true", help="continue an unfinished last run"
    )
    run.add_argument(
        "--test", action="store_true", help="publish only if the model tests pass"
    )
    add(_ingest, place, pages).add_argument(
        "--endpoints", nargs="+", default=STATEMENT_NAMES
    )
    add(_process, place, grain)
    add(_validate, place, rules)
    add(_transform, place, grain)
    add(_test, place)
    add(_status, place, output)
    add(_history, place, table)
    add(_rollback, place, table).add_argument("version", type=int)
    add(_unused, place, table).add_argument(
        "--keep", type=int, default=10, help="versions to keep"
    )
    stream = add(_stream, place, output)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("folder", help="where responses or Bronze rows arrive")
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    sql = add(_sql, place, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--pin", type=int, nargs="+", default=(), help="show version N as marts_vN"
    )
    query = add(_query, output)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "data_dir", help="a folder with one <name>.parquet per input table"
    )
    return parser

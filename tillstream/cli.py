"""Run the library's jobs from the command line, with `python -m tillstream` or spark-submit."""

import argparse
import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillstream.functions.clock import HOUR
from tillstream.functions.wire import UNWRAPPERS
from tillstream.jobs import database, named_tables, recovery, retention
from tillstream.jobs.archive import compact_archive
from tillstream.jobs.lake_tables import refresh_dashboard_from_silver
from tillstream.jobs.publish import publish_orders, publish_till_lines
from tillstream.operators.generate import SyntheticOrders
from tillstream.operators.recovery import (
    LINK_WINDOW_MILLISECONDS,
    compute_settlement_status,
)
from tillstream.plans.catalog import all_plans
from tillstream.schemas import COUNTRIES, FEEDS, TOPICS
from tillstream.scratch import materialize
from tillstream.session import build_session
from tillstream.sources.archive import read_archive_files
from tillstream.sources.database import Database, Ranges
from tillstream.sources.kafka import KafkaLog
from tillstream.sources.lake import Lake
from tillstream.sources.log import EARLIEST, LATEST, FileLog, MessageLog
from tillstream.sources.menu_csv import read_price_list
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import archive, ingest, metrics, orders
from tillstream.streaming.freshness import STALL_SECONDS, FreshnessMonitor
from tillstream.streaming.price_alerts import PriceAlerts
from tillstream.streaming.runner import IMMEDIATE_TRIGGER, DRAIN_TRIGGER, await_all

LIVE_TABLES = {
    "store-sales": metrics.StoreSales,
    "hourly-volume": metrics.HourlyVolume,
    "payment-mix": metrics.PaymentMix,
    "top-items": metrics.TopItems,
    "store-sessions": metrics.StoreSessions,
    "feed-health": metrics.FeedHealth,
    "distinct-orders": orders.DistinctOrders,
    "items-with-orders": orders.ItemOrderJoin,
    "order-completion": orders.OrderCompletion,
    "current-orders": orders.CurrentOrders,
}


def _parse_option(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE` or `KEY=env:NAME`, which reads the environment to keep secrets off the command line."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE or KEY=env:NAME")
    if value.startswith("env:"):
        name = value.removeprefix("env:")
        if name not in os.environ:
            raise argparse.ArgumentTypeError(
                f"the environment variable {name} is not set"
            )
        value = os.environ[name]
    return key, value


def _add_key_value_arg(parser: ArgumentParser, flag: str, description: str) -> None:
    help_text = (
        f"{description}; may be repeated; a value env:NAME is read from the environment"
    )
    parser.add_argument(
        flag,
        type=_parse_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_log_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", metavar="PATH", help="a message log in Parquet")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    _add_key_value_arg(
        parser, "--log-option", "an option of the source, such as maxOffsetsPerTrigger"
    )


def _build_log(spark: SparkSession, args: Namespace) -> MessageLog:
    options = dict(args.log_option)
    if args.kafka:
        return KafkaLog(spark, args.kafka, options=options)
    return FileLog(spark, args.log, stream_options=options)


def _add_lake_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, metavar="FOLDER", help="where the tables lie"
    )
    parser.add_argument(
        "--checkpoints", metavar="FOLDER", help="default: <lake>/_checkpoints"
    )
    parser.add_argument("--lake-format", default="parquet", help="default: %(default)s")
    parser.add_argument(
        "--database",
        default="default",
        help="where the catalog lists bronze and silver",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="of a new live table; default: the shuffle partitions",
    )


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(
        spark,
        args.lake,
        args.checkpoints,
        args.lake_format,
        args.database,
        args.state_partitions,
    )


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse-format",
        default="parquet",
        help="a Spark data source; default: %(default)s",
    )
    _add_key_value_arg(
        parser, "--warehouse", "a connection option, such as path or url"
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse_format, dict(args.warehouse))


def _build_database(spark: SparkSession, options: list[tuple[str, str]]) -> Database:
    jdbc_options = dict(options)
    if "url" not in jdbc_options:
        raise SystemExit("a database needs the option url=<JDBC URL>")
    return Database(spark, jdbc_options.pop("url"), jdbc_options)


def _add_trigger_arg(parser: ArgumentParser, default: str) -> None:
    parser.add_argument(
        "--trigger",
        default=default,
        help=f"an interval, or {DRAIN_TRIGGER}; default: %(default)s",
    )


def _add_start_arg(parser: ArgumentParser, default: str) -> None:
    help_text = "where a first run begins; default: %(default)s"
    parser.add_argument(
        "--start", choices=[EARLIEST, LATEST], default=default, help=help_text
    )


def _add_unwrap_arg(parser: ArgumentParser) -> None:
    help_text = (
        "decode the second encoding exactly, or strip its escapes; default: %(default)s"
    )
    parser.add_argument(
        "--unwrap", choices=UNWRAPPERS, default="decode", help=help_text
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic orders and their items."""
    menu = read_price_list(spark, args.menu)
    generator = SyntheticOrders(
        menu, args.count, args.base_time, args.countries, args.seed
    )
    publish_orders(generator.orders(), generator.items(), _build_log(spark, args))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Price till lines, build their orders and publish both."""
    lines = spark.read.parquet(args.till_lines)
    menu = read_price_list(spark, args.menu)
    publish_till_lines(lines, menu, _build_log(spark, args), _build_lake(spark, args))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive topics as newline-delimited JSON."""
    queries = archive.start_archive(
        _build_log(spark, args),
        args.topics,
        args.root,
        args.checkpoints,
        args.batch_size,
        args.folder_seconds,
        args.start,
        args.trigger,
        args.parallel_moves,
    )
    await_all(queries.values())


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive into a few large files per topic and day."""
    compact_archive(read_archive_files(spark, args.root), args.target).show(
        truncate=False
    )


def _ingest_bronze(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw topic messages into bronze tables."""
    log = _build_log(spark, args)
    lake = _build_lake(spark, args)
    queries = ingest.start_bronze(
        log, lake, args.topics, args.pattern, args.start, args.trigger, args.keep
    )
    FreshnessMonitor(lake).watch("bronze", queries)


def _ingest_silver(spark: SparkSession, args: Namespace) -> None:
    """Parse the bronze tables into silver tables."""
    lake = _build_lake(spark, args)
    feeds = [feed for feed in FEEDS if feed.topic in args.topics]
    FreshnessMonitor(lake).watch(
        "silver", ingest.start_silver(lake, feeds, args.unwrap, args.trigger)
    )


def _rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver tables from all bronze data with lossless decoding. Stop their streams first."""
    for feed in FEEDS:
        if feed.topic in args.topics:
            ingest.rebuild_silver(_build_lake(spark, args), feed)


def _upgrade_silver(spark: SparkSession, args: Namespace) -> None:
    """Add the next schema version's fields to silver tables, backfilled from bronze. Stop their streams first."""
    for feed in FEEDS:
        if feed.topic in args.topics:
            ingest.upgrade_silver(_build_lake(spark, args), feed)


def _expire_bronze(spark: SparkSession, args: Namespace) -> None:
    """Delete old bronze rows already consumed by silver and compact the rest. Stop the topics' streams first."""
    lake = _build_lake(spark, args)
    feeds = [feed for feed in FEEDS if feed.topic in args.topics]
    for feed in feeds:
        retention.expire_bronze(lake, feed.topic, args.before)
    retention.retention_report(lake, feeds).orderBy(
        ["broker_day", "topic"], ascending=False
    ).show()


def _show_tables(spark: SparkSession, args: Namespace) -> None:
    """Show the columns and counts of the catalog's bronze and silver tables."""
    named_tables.describe_tables(spark, args.database, args.tables).show(
        1000, truncate=False
    )


def _export_by_name(spark: SparkSession, args: Namespace) -> None:
    """Export the silver tables to the warehouse, resolving them through a shared catalog."""
    named_tables.export_by_name(
        spark, args.database, _build_warehouse(spark, args), args.mode
    )


def _match_settlements(spark: SparkSession, args: Namespace) -> None:
    """Match payments to orders, write the settlements table and show order counts by status."""
    settlements = _build_lake(spark, args).replace(
        compute_settlement_status(_build_log(spark, args).read()), "settlements"
    )
    settlements.groupBy("status").count().show()


def _process_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Store dead letters whose order never arrived and show counts of all dead letters by outcome."""
    log = _build_log(spark, args)
    lake = _build_lake(spark, args)
    dead_letters = (
        recovery.resend_dead_letters(log, lake)
        if args.resend
        else recovery.classify_dead_letters(log.read(), lake)
    )
    dead_letters.groupBy("outcome").count().show()


def _relink_items(spark: SparkSession, args: Namespace) -> None:
    """Relink items from offline tills to their orders and show counts by status."""
    links = recovery.relink_offline_items(
        _build_log(spark, args).read(), _build_lake(spark, args), args.within_ms
    )
    links.groupBy("status").count().show()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the silver tables to the warehouse."""
    FreshnessMonitor(_build_lake(spark, args)).export(
        _build_warehouse(spark, args), args.mode
    )


def _refresh_all_layers(spark: SparkSession, args: Namespace) -> None:
    """Refresh bronze, silver and the warehouse, then exit."""
    monitor = FreshnessMonitor(_build_lake(spark, args))
    monitor.run_all_layers(
        _build_log(spark, args), _build_warehouse(spark, args), args.unwrap, args.start
    )


def _check_freshness(spark: SparkSession, args: Namespace) -> None:
    """Show the latency of the latest batches, and fail if a layer has stalled."""
    report = FreshnessMonitor(_build_lake(spark, args)).report(
        _build_log(spark, args).read(), args.stall_seconds
    )
    report = materialize(report, "freshness")
    report.orderBy(["is_stalled", "committed_at"], ascending=False).show(truncate=False)
    if not report.filter("is_stalled").isEmpty():
        raise SystemExit("a layer has stalled")


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse's dashboard table from the silver tables."""
    refresh_dashboard_from_silver(
        _build_lake(spark, args), _build_warehouse(spark, args)
    )


def _stream_live_table(spark: SparkSession, args: Namespace) -> None:
    """Stream updates from the topics into a live table."""
    table = LIVE_TABLES[args.table](_build_lake(spark, args))
    await_all(table.start(_build_log(spark, args), args.trigger))
    table.read().show()


def _stream_price_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of item messages whose item or price does not match the menu."""
    alerts = PriceAlerts(
        _build_lake(spark, args), materialize(read_price_list(spark, args.menu), "menu")
    )
    await_all(alerts.start(_build_log(spark, args), args.trigger))
    alerts.read().show()


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a database table into the lake using parallel range-partitioned reads."""
    ranges = Ranges(args.column, *args.bounds, args.ranges)
    database.extract_to_lake(
        _build_database(spark, args.source),
        args.table,
        ranges,
        _build_lake(spark, args),
    )


def _copy_orders(spark: SparkSession, args: Namespace) -> None:
    """Load a reporting database from the business database's orders and stores."""
    source = _build_database(spark, args.source)
    predicates = args.predicate or source.by_leading_digits("order_id", args.ranges)
    database.copy_orders(source, _build_database(spark, args.target), split=predicates)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a directory of input tables."""
    result = all_plans()[args.plan](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _format_plan_list() -> str:
    return "plans:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(plan)}" for name, plan in all_plans().items()
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *arg_builders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for add_args in arg_builders:
            add_args(subparser)
        return subparser

    command = add_command("generate", _generate, _add_log_args)
    command.add_argument("--menu", required=True, metavar="CSV")
    command.add_argument("--count", required=True, type=int, help="orders per country")
    command.add_argument("--countries", nargs="+", default=COUNTRIES)
    command.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same order ids"
    )
    command.add_argument(
        "--base-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )

    command = add_command("publish", _publish, _add_log_args, _add_lake_args)
    command.add_argument("--till-lines", required=True, metavar="PARQUET")
    command.add_argument("--menu", required=True, metavar="CSV")

    command = add_command("archive", _archive, _add_log_args)
    command.add_argument("--root", required=True, metavar="FOLDER")
    command.add_argument("--checkpoints", required=True, metavar="FOLDER")
    command.add_argument("--topics", nargs="+", default=TOPICS)
    command.add_argument(
        "--batch-size",
        type=int,
        default=archive.LINES_PER_FILE,
        help="most lines in a file",
    )
    command.add_argument(
        "--folder-seconds", type=int, default=HOUR, help="time that a folder covers"
    )
    command.add_argument(
        "--parallel-moves",
        type=int,
        default=archive.PARALLEL_MOVES,
        help="renames at a time",
    )
    _add_start_arg(command, LATEST)
    _add_trigger_arg(command, archive.ARCHIVE_TRIGGER)

    command = add_command("compact", _compact)
    command.add_argument("--root", required=True, metavar="FOLDER")
    command.add_argument("--target", required=True, metavar="FOLDER")

    command = add_command("bronze", _ingest_bronze, _add_log_args, _add_lake_args)
    command.add_argument(
        "--topics", nargs="+", default=TOPICS, help="topics that get a table"
    )
    command.add_argument(
        "--pattern", default=ingest.ORDER_TOPIC_PATTERN, help="default: %(default)s"
    )
    command.add_argument(
        "--keep",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="further message columns",
    )
    _add_start_arg(command, LATEST)
    _add_trigger_arg(command, ingest.BRONZE_TRIGGER)

    command = add_command("silver", _ingest_silver, _add_lake_args, _add_unwrap_arg)
    command.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)
    _add_trigger_arg(command, IMMEDIATE_TRIGGER)

    command = add_command("rebuild-silver", _rebuild_silver, _add_lake_args)
    command.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)

    command = add_command("upgrade-silver", _upgrade_silver, _add_lake_args)
    command.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)

    command = add_command("expire-bronze", _expire_bronze, _add_lake_args)
    command.add_argument("--topics", nargs="+", choices=TOPICS, default=TOPICS)
    command.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="a date or time, by default UTC",
    )

    command = add_command("tables", _show_tables)
    command.add_argument("--database", default="default")
    command.add_argument("--tables", nargs="+", default=named_tables.LAYER_TABLES)

    command = add_command("export-by-name", _export_by_name, _add_warehouse_args)
    command.add_argument("--database", default="default")
    command.add_argument(
        "--mode", choices=["errorifexists", "overwrite"], default="errorifexists"
    )

    add_command("settlements", _match_settlements, _add_log_args, _add_lake_args)

    command = add_command(
        "dead-letters", _process_dead_letters, _add_log_args, _add_lake_args
    )
    command.add_argument(
        "--resend", action="store_true", help="also publish the missing orders"
    )

    command = add_command("relink-items", _relink_items, _add_log_args, _add_lake_args)
    command.add_argument(
        "--within-ms",
        type=int,
        default=LINK_WINDOW_MILLISECONDS,
        help="default: %(default)s",
    )

    command = add_command("export", _export, _add_lake_args, _add_warehouse_args)
    command.add_argument(
        "--mode", choices=["errorifexists", "overwrite"], default="errorifexists"
    )

    _add_start_arg(
        add_command(
            "all-layers",
            _refresh_all_layers,
            _add_log_args,
            _add_lake_args,
            _add_warehouse_args,
            _add_unwrap_arg,
        ),
        EARLIEST,
    )

    add_command("dashboard", _refresh_dashboard, _add_lake_args, _add_warehouse_args)

    command = add_command("live", _stream_live_table, _add_log_args, _add_lake_args)
    command.add_argument("table", choices=LIVE_TABLES)
    _add_trigger_arg(command, "1 minute")

    command = add_command(
        "price-alerts", _stream_price_alerts, _add_log_args, _add_lake_args
    )
    command.add_argument("--menu", required=True, metavar="CSV")
    _add_trigger_arg(command, IMMEDIATE_TRIGGER)

    command = add_command("freshness", _check_freshness, _add_log_args, _add_lake_args)
    command.add_argument(
        "--stall-seconds", type=int, default=STALL_SECONDS, help="default: %(default)s"
    )

    command = add_command("extract", _extract, _add_lake_args)
    _add_key_value_arg(command, "--source", "a JDBC option, at least url")
    command.add_argument("--table", required=True)
    command.add_argument(
        "--column", required=True, help="a numeric column to divide the table by"
    )
    command.add_argument(
        "--bounds", required=True, type=int, nargs=2, metavar=("LOWER", "UPPER")
    )
    command.add_argument("--ranges", type=int, default=8)

    command = add_command("copy-orders", _copy_orders)
    _add_key_value_arg(command, "--source", "a JDBC option, at least url")
    _add_key_value_arg(command, "--target", "a JDBC option, at least url")
    command.add_argument(
        "--ranges",
        type=int,
        default=database.CONNECTIONS,
        help="of the order id, read in parallel",
    )
    command.add_argument(
        "--predicate",
        action="append",
        metavar="SQL",
        help="one read each, in place of the ranges",
    )

    command = add_command("run", _run_plan)
    command.epilog = _format_plan_list()
    command.add_argument("plan", choices=all_plans(), metavar="PLAN")
    command.add_argument(
        "--data", required=True, metavar="FOLDER", help="the input tables"
    )
    command.add_argument(
        "--out",
        metavar="FOLDER",
        help="write the result there as Parquet, instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.job(SparkSession.getActiveSession() or build_session(), args)

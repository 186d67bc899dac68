"""Exact order analytics and table loads on Spark for data whose keys are badly skewed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from evenkeel.operators import partitioning, profiling, type_advice
from evenkeel.plans.feeds import customers, landing, products
from evenkeel.plans.feeds.full_run import load_landing_folder
from evenkeel.plans.orders import (
    compaction,
    corrections,
    facts,
    full_run,
    increments,
    loads,
)
from evenkeel.queries import discover_queries
from evenkeel.reporting import log, show
from evenkeel.session import build_session
from evenkeel.sources import files
from evenkeel.sources.csv_files import read_csv_lines
from evenkeel.sources.samples import generate_sample_orders
from evenkeel.sources.tables import read_validated_table
from evenkeel.streaming import alerts, closing, events, returns, running
from evenkeel.streaming.jobs import StreamJob

_STREAMING_JOBS = {
    "key-totals": running.start_key_totals,
    "rollup": running.start_rollup_upsert,
    "closed-days": closing.start_closed_daily_totals,
    "skew-alerts": alerts.start_skew_alerts,
    "distinct-events": events.start_distinct_events,
}

_DISTRICT_STREAM = "district-totals"
_RETURN_STREAM = "return-totals"

_DIMENSIONS = {
    "products": products.product_upsert,
    "product_history": products.product_change_history,
    "customers": customers.customer_upsert,
    "customer_history": customers.customer_change_history,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in a session of its own, which is stopped however the command ends."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session(f"evenkeel {args.command}") as spark:
        return run(spark, args)


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command and return its exit status."""
    try:
        args.action(spark, args)
    except KeyboardInterrupt:
        log.warning("%s was interrupted", args.command)
        return 130
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="evenkeel", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Namespace], None],
    ) -> Callable[..., object]:
        name = action.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add = command(_load_orders)
    add("data_dir", help="folder of the input tables")
    add("output_dir", help="folder of the target tables; a second run appends to them")
    add(
        "--hot-keys",
        nargs="+",
        default=(),
        help="outlets to roll up in two salted phases",
    )
    add("--prefix", default="orders", help="start of the table names")
    add("--run-time", type=datetime.fromisoformat, help="stamp the rows with this time")

    add = command(_merge_orders)
    add("data_dir", help="folder of the input tables")
    add("target", help="folder of the rollup table")
    add(
        "--compact",
        action="store_true",
        help="rewrite it now, so that reading is a plain scan",
    )

    add = command(_rewrite_orders)
    add("data_dir", help="folder of the input tables")
    add("target", help="a new folder, or one that holds an earlier copy")

    add = command(_correct_orders)
    add("data_dir", help="folder of the input tables")
    add(
        "output_dir", help="folder of the clean orders, their rollup and the quarantine"
    )

    add = command(_compact_orders)
    add("table", help="an order table with one folder per outlet")
    add("--rows-per-file", type=int, default=4_000_000)

    add = command(_load_facts)
    add("data_dir", help="folder of the input tables")
    add("output_dir", help="folder of the facts and the two histories")
    add("--name", default="order_facts", help="name of the fact table")

    add = command(_load_feeds)
    add(
        "landing_dir",
        help=f"holds CSV files in the subfolders {', '.join(landing.FEEDS)}",
    )
    add("output_dir", help="folder of the four tables and their quarantines")
    add(
        "--start-from",
        help="folder of input tables from which absent tables are filled first",
    )

    add = command(_load_csv)
    add("feed", choices=landing.FEEDS)
    add("source", help="a CSV file, or a folder of them")
    add("output_dir", help="folder of the typed table and its quarantine")

    add = command(_update_dimensions)
    add("data_dir", help="folder of the input tables")
    add("output_dir", help="folder of the maintained tables")
    add("--only", nargs="+", choices=_DIMENSIONS, default=_DIMENSIONS)

    add = command(_stream)
    add("job", choices=[*_STREAMING_JOBS, _DISTRICT_STREAM, _RETURN_STREAM])
    add("source", help="the watched folder")
    add("target", help="folder of the result")
    add("checkpoint", help="folder of the job's progress")
    add(
        "--interval", default=StreamJob.interval, help="how often to look for new files"
    )
    add(
        "--max-files",
        type=int,
        help="files per micro-batch; for closed-days, those of one drop",
    )
    add(
        "--lookup",
        help=f"the Parquet table of outlets and districts, for {_DISTRICT_STREAM}",
    )
    add("--headers", help=f"the watched folder of return headers, for {_RETURN_STREAM}")
    add(
        "--once",
        action="store_true",
        help="consume the files that are there, then stop",
    )

    add = command(_profile)
    add("source", help="any Parquet file or folder")
    add("columns", nargs="+", help="the key columns to grade")

    add = command(_advise_types)
    add("source", help="any Parquet file or folder")

    add = command(_query)
    add("name", choices=discover_queries(), metavar="name", help="one of: %(choices)s")
    add("data_dir", help="folder of the input tables")
    add(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )

    add = command(_sample)
    add("output", help="a new folder")
    add("--rows", type=int, default=10_000)
    add(
        "--hot-share",
        type=float,
        default=0.8,
        help="share of the rows on the hot outlet",
    )
    add("--day", type=date.fromisoformat, default=date(2025, 1, 1))
    add("--seed", type=int, default=0)
    return parser


def _load_orders(spark: SparkSession, args: Namespace) -> None:
    """Stage the orders, write their rollups and append the later batches."""
    load = full_run.run_order_load(
        spark,
        args.data_dir,
        args.output_dir,
        name_prefix=args.prefix,
        hot_keys=args.hot_keys,
        run_time=args.run_time,
    )
    load.require_complete()


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Bring a rollup table up to date with the batches that it has not seen."""
    table = increments.merge_new_batches(spark, args.data_dir, args.target)
    if args.compact:
        table.compact()


def _rewrite_orders(spark: SparkSession, args: Namespace) -> None:
    """Replace a copy of the staged orders by compressed Parquet with real dates."""
    loads.overwrite_typed(
        read_validated_table(spark, args.data_dir, "raw_orders"), args.target
    )


def _correct_orders(spark: SparkSession, args: Namespace) -> None:
    """Apply new batches to the clean orders and their rollup, replacing corrected lines."""
    corrections.order_corrections_load(spark, args.data_dir, args.output_dir)


def _compact_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of rare outlets, and cut hot outlets into files of even size."""
    compaction.orders_by_outlet(spark, args.table).compact(args.rows_per_file)


def _load_facts(spark: SparkSession, args: Namespace) -> None:
    """Build the sales facts: each order with the customer and product versions of its day."""
    facts.order_fact_load(spark, args.data_dir, args.output_dir, args.name)


def _load_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load the newly landed files of all four feeds into their tables, each file once."""
    load_landing_folder(spark, args.landing_dir, args.output_dir, args.start_from)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a feed's CSV files into a typed table, quarantining bad lines."""
    landing.load_feed(read_csv_lines(spark, args.source), args.feed, args.output_dir)


def _update_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Apply new deliveries to the product and customer tables and their histories."""
    for name in args.only:
        _DIMENSIONS[name](spark, args.data_dir, files.join(args.output_dir, name))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a folder of arriving Parquet files."""
    interval = None if args.once else args.interval
    job = StreamJob(
        spark, args.source, args.target, args.checkpoint, interval, args.max_files
    )
    if args.job in _STREAMING_JOBS:
        query = _STREAMING_JOBS[args.job](job)
    elif args.job == _DISTRICT_STREAM and args.lookup:
        query = running.start_district_totals(job, spark.read.parquet(args.lookup))
    elif args.job == _RETURN_STREAM and args.headers:
        query = returns.start_return_totals(job, args.headers)
    else:
        needed = "--lookup" if args.job == _DISTRICT_STREAM else "--headers"
        raise ValueError(f"{args.job} needs {needed}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Report a table's size and partitions, grade the skew of key columns and raise alerts."""
    table = spark.read.parquet(args.source)
    show(f"Size of {args.source}", partitioning.memory_report(table))
    report = profiling.monitor_skew(table, args.columns)
    show(f"Skew in {args.source}", report, rows=len(args.columns))


def _advise_types(spark: SparkSession, args: Namespace) -> None:
    """Find the text and integer columns of a table that would fit a more compact type."""
    table = spark.read.parquet(args.source)
    show(
        f"Types in {args.source}",
        type_advice.advise_types(table),
        rows=len(table.columns),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        show(args.name, result)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write made-up skewed orders, to try the jobs or size a cluster."""
    orders = generate_sample_orders(
        spark, args.rows, hot_share=args.hot_share, day=args.day, seed=args.seed
    )
    orders.write.parquet(args.output)

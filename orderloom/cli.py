"""Load retail order files into Parquet tables, and report on them."""

import argparse
import datetime
import importlib
import inspect
import sys
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import derived, export, merge, star
from orderloom.jobs.ingest import IngestRun, ingest
from orderloom.jobs.views import publish_views
from orderloom.jobs.withdrawal import roll_back_batches
from orderloom.models import demand, fulfillment_days, low_stock_risk
from orderloom.models.evaluation import ERRORS
from orderloom.session import build_session
from orderloom.sources.snapshots import find_unreferenced_paths
from orderloom.sources.tables import order_updates, read_table
from orderloom.sources.warehouse import (
    register_existing_tables,
    open_warehouse,
    read_orders,
)
from orderloom.streaming.loads import start_folder_stream

EXIT_FILES_REJECTED = 1

_QUERY_MODULES = (
    "reporting",
    "loading",
    "quality",
    "audit",
    "sales",
    "stock",
    "learning",
    "live",
)
_DERIVED_TABLES = {"stores": derived.STORE_SUMMARY, "queue": derived.REORDER_QUEUE}
_MODELS = {
    "fulfillment": fulfillment_days.train,
    "low-stock": low_stock_risk.train,
    "demand": demand.backtest,
}
_DEFAULT_SHOW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    return options.run(build_session(options.master), options) or 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in `orderloom.plans`, keyed by function name."""
    modules = [
        importlib.import_module(f"orderloom.plans.{name}") for name in _QUERY_MODULES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("ingest", _ingest, _table_options, _input_options)
    add_command("report", _report, _table_options, _export_options)
    add_command("daily", _daily, _table_options, _input_options, _export_options)

    add_command("compact", _compact, _table_options)

    withdraw_parser = add_command(
        "withdraw", _withdraw, _table_options, _result_options
    )
    withdraw_parser.add_argument("batch_ids", nargs="+", metavar="batch_id")
    withdraw_parser.add_argument(
        "--data", required=True, help="folder of first orders and all updates"
    )

    star_parser = add_command("star", _star)
    star_parser.add_argument(
        "--output", required=True, help="location of the star schema"
    )
    source_group = star_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="model all orders at this table location"
    )
    source_group.add_argument(
        "--data", help="refresh the model by this folder's order_updates"
    )

    unused_parser = add_command("unused", _unused, _table_options)
    unused_parser.add_argument(
        "--keep-commits", type=int, default=10, help="commits still being read"
    )

    watch_parser = add_command("watch", _watch, _table_options, _input_options)
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )

    adopt_parser = add_command("adopt", _adopt, _table_options)
    adopt_parser.add_argument(
        "--orders", required=True, help="existing Parquet order table"
    )
    adopt_parser.add_argument("--rejects", help="existing Parquet reject table")

    sql_parser = add_command("sql", _sql, _table_options, _result_options)
    sql_parser.add_argument("statement")

    train_parser = add_command("train", _train, _table_options)
    train_parser.add_argument("model", choices=_MODELS)
    train_parser.add_argument(
        "--before", required=True, type=datetime.date.fromisoformat, metavar="DATE"
    )
    train_parser.add_argument(
        "--output", required=True, help="location of the model and its predictions"
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_fn in get_named_queries().items():
        help_text = query_fn.__doc__.replace("%", "%%")
        query_parser = query_subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        query_parser.add_argument(
            "--data", required=True, help="table location or <table>.parquet folder"
        )
        for parameter in _get_query_parameters(query_fn):
            _add_parameter_option(query_parser, parameter)
        _result_options(query_parser)
    return parser


def _get_query_parameters(query_fn: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query_fn).parameters.values())[2:]


def _add_parameter_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option, inferring its type and `nargs` from the parameter's annotation."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    item_type = next(iter(typing.get_args(param_type)), param_type)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=datetime.date.fromisoformat if item_type is datetime.date else item_type,
        nargs=None if item_type is param_type else "*",
        required=parameter.default is parameter.empty,
        default=parameter.default,
        metavar=item_type.__name__.upper(),
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="location of the stored tables")


def _input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="a CSV file or a folder of them")
    parser.add_argument(
        "--names", default="*", help="take only files whose names match"
    )
    parser.add_argument(
        "--keep",
        action="append",
        default=[],
        choices=_DERIVED_TABLES,
        help="also keep this stored summary current",
    )


def _export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="location of the exported report"
    )
    parser.add_argument(
        "--formats", nargs="+", default=export.FORMATS, choices=export.ALL_FORMATS
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sort", nargs="+", metavar="COLUMN", help="sort the rows ascending"
    )
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=_DEFAULT_SHOW_ROWS, help="otherwise, rows to print"
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load CSV files into the order and reject tables."""
    return _print_run(_load_input(spark, options))


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the report as JSON and HTML."""
    _print_export(
        export.export_report(spark, options.tables, options.output, options.formats)
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load CSV files, then export the report."""
    run = _load_input(spark, options)
    exit_code = _print_run(run)
    _print_export(export.export_snapshot(run.tables, options.output, options.formats))
    return exit_code


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Watch a directory and load each new CSV file once."""
    stream = start_folder_stream(
        spark,
        options.input,
        options.tables,
        _get_selected_derived_tables(options),
        options.every,
        options.names,
    )
    stream.awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge pending changes into the tables, to speed up reading."""
    merge.compact_tables(spark, options.tables)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back batches from the order table and list the affected orders."""
    history = read_table(spark, options.data, "fact_orders"), order_updates(
        spark, options.data
    )
    _write_or_show(
        roll_back_batches(options.batch_ids, *history, options.tables), options
    )


def _star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or refresh the order star schema and print its table paths."""
    if options.tables:
        star.load_star_schema(
            read_orders(open_warehouse(spark, options.tables)), options.output
        )
    else:
        star.refresh_star_schema(order_updates(spark, options.data), options.output)
    snapshot = star.compact_star_schema(spark, options.output)
    for name in snapshot.datasets:
        print(f"{name}:", *snapshot.paths(name))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the paths that recent commits no longer need. Nothing is deleted."""
    for path in find_unreferenced_paths(spark, options.tables, options.keep_commits):
        print(path)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register existing Parquet tables without copying them."""
    register_existing_tables(spark, options.tables, options.orders, options.rejects)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL over the stored tables and the three views."""
    publish_views(open_warehouse(spark, options.tables))
    _write_or_show(spark.sql(options.statement), options)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on orders before a cutoff date and evaluate it on later orders."""
    orders = read_orders(open_warehouse(spark, options.tables))
    published = _MODELS[options.model](orders, options.before, options.output)
    _print_metrics(**published.read(ERRORS).first().asDict())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query against a data directory."""
    query_fn = get_named_queries()[options.name]
    query_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(query_fn)
    }
    _write_or_show(query_fn(spark, options.data, **query_kwargs), options)


def _get_selected_derived_tables(
    options: argparse.Namespace,
) -> list[derived.DerivedTable]:
    return [table for name, table in _DERIVED_TABLES.items() if name in options.keep]


def _load_input(spark: SparkSession, options: argparse.Namespace) -> IngestRun:
    return ingest(
        spark,
        options.input,
        options.tables,
        _get_selected_derived_tables(options),
        options.names,
    )


def _print_run(run: IngestRun) -> int:
    totals = run.totals().first().asDict()
    rejected_file_count = totals.pop("refused_files")
    _print_metrics(**totals)
    if not rejected_file_count:
        return 0
    print(
        f"Refused {rejected_file_count} file(s); the view load_log lists them all",
        file=sys.stderr,
    )
    for file in run.refusals().orderBy("file_id").take(_DEFAULT_SHOW_ROWS):
        print(f"  {file.file_name}: {file.message or file.status}", file=sys.stderr)
    return EXIT_FILES_REJECTED


def _print_export(result: export.Export) -> None:
    _print_metrics(stores=result.stores, reorder_items=result.reorder_items)
    print(*result.paths(), sep="\n")


def _print_metrics(**metrics: object) -> None:
    print(*(f"{name}={value}" for name, value in metrics.items()))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.sort:
        df = df.orderBy(*options.sort)
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)

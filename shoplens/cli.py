"""Run a job, a stream or an analysis from the command line or with ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.catalog_revision import ItemStore, revise_catalog
from shoplens.jobs.distribution_report import report_distributions
from shoplens.jobs.high_value_export import export_high_value_users
from shoplens.jobs.purchase_archive import archive_purchases
from shoplens.jobs.purchase_patterns import mine_purchase_patterns
from shoplens.jobs.quality_assessment import assess_quality
from shoplens.jobs.rule_refresh import RuleStore
from shoplens.jobs.user_table import UserTable
from shoplens.operators.purchases import purchase_facts
from shoplens.plans import (
    cleaning,
    distributions,
    exports,
    ingest,
    patterns,
    predictions,
    purchases,
    quality,
    segments,
)
from shoplens.session import build_session
from shoplens.sources.catalog_file import read_catalog
from shoplens.sources.sinks import write_parquet
from shoplens.sources.user_files import UserFiles
from shoplens.sources.versions import publish
from shoplens.streaming import purchases as purchase_streams
from shoplens.streaming import users as user_streams
from shoplens.streaming.base import read_deliveries
from shoplens.streaming.intake import ingest_feed

logger = logging.getLogger(__name__)

STREAMS = {
    "facts": purchase_streams.FactTable,
    "counters": purchase_streams.PurchaseCounters,
    "baskets": purchase_streams.DailyBaskets,
    "refund-windows": purchase_streams.RefundWindows,
    "sequences": purchase_streams.SequenceCounts,
    "first-rows": user_streams.FirstUserRows,
    "quality": user_streams.QualityMonitor,
    "distributions": user_streams.DistributionCounts,
    "high-value": user_streams.HighValueArrivals,
}

_ANALYSIS_MODULES = (
    ingest,
    quality,
    cleaning,
    distributions,
    segments,
    purchases,
    patterns,
    predictions,
    exports,
)
_PATH_HELP = {
    "input": "a Parquet file of user rows, or a folder of them",
    "catalog": "the product catalog's JSON file",
    "output": "the folder that results are published in",
    "data": "a folder of named Parquet tables",
}
_OPTIONS = {
    "verify_pages": {
        "action": "store_true",
        "help": "first read whole files, to find damage in columns that the job does not use too",
    },
    "date_formats": {
        "nargs": "+",
        "default": (),
        "metavar": "PATTERN",
        "help": "patterns such as yyyy/MM/dd, tried in order on dates that are not ISO",
    },
    "months": {"nargs": "+", "help": "build only these months again, such as 2024-3"},
    "every": {"help": "like '1 minute'; leave out to catch up and stop"},
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def get_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in analyses that run on a data directory, keyed by name."""
    return {
        name: function
        for module in _ANALYSIS_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _get_job_options(job: Callable) -> list[str]:
    return [name for name in _OPTIONS if name in inspect.signature(job).parameters]


def _make_batch_command(job: Callable, *path_args: str) -> Command:
    def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
        options = {name: getattr(args, name) for name in _get_job_options(job)}
        result = job(
            spark, *(getattr(args, path_arg) for path_arg in path_args), **options
        )
        logger.info("Published %s", result.path)
        return result.table

    return run


def _run_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    users = UserFiles(spark, args.input).read()
    catalog = read_catalog(spark, args.catalog)
    return purchase_facts(users, catalog, args.date_formats)


def _manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return UserFiles(spark, args.input).manifest()


def _store_items(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    item_store = ItemStore(spark, args.output)
    item_store.create(_run_facts(spark, args))
    return item_store.counters()


def _intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest_feed(
        spark, args.input, args.catalog, args.output, args.date_formats, args.every
    )


def _merge_users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = UserTable(spark, args.output)
    files = UserFiles(spark, args.input)
    if args.initial:
        table.create(files.read())
    elif files.are_numbered:
        table.merge(files.read())
    else:
        raise SystemExit(
            "A delivery needs a row_order column, by which repeats are recognised."
        )
    return table.read().groupBy("origin").count()


def _refresh_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rule_store = RuleStore(spark, args.output)
    rule_store.add(_run_facts(spark, args))
    return rule_store.refresh()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    def require_option(option: str) -> str:
        if getattr(args, option) is None:
            raise SystemExit(f"The stream '{args.name}' needs --{option}.")
        return getattr(args, option)

    job_cls = STREAMS[args.name]
    if issubclass(job_cls, purchase_streams.PurchaseStream):
        job = job_cls(
            spark,
            args.output,
            read_catalog(spark, require_option("catalog")),
            args.date_formats,
        )
    elif job_cls is user_streams.HighValueArrivals:
        job = job_cls(
            spark, args.output, UserFiles(spark, require_option("baseline")).read()
        )
    else:
        job = job_cls(spark, args.output)
    job.run(read_deliveries(spark, args.input), args.every)
    return job.result()


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = get_analyses()[args.name](spark, args.data)
    if args.output is None:
        return result_df
    with publish(spark, args.output) as run_dir:
        return write_parquet(result_df, run_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, help_text: str, handler: Command, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            arg_spec = _OPTIONS.get(arg_name) or {
                "required": True,
                "help": _PATH_HELP[arg_name],
            }
            subparser.add_argument(f"--{arg_name.replace('_', '-')}", **arg_spec)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        return subparser

    def add_job(name: str, help_text: str, job: Callable, *path_args: str) -> None:
        add_command(
            name,
            help_text,
            _make_batch_command(job, *path_args),
            *path_args,
            *_get_job_options(job),
        )

    io_args = ("input", "output")
    catalog_args = ("input", "catalog", "output")
    add_command(
        "manifest", "list a delivery's files, rows and columns", _manifest, "input"
    )
    add_job("quality", "profile, clean and profile again", assess_quality, *io_args)
    add_job(
        "distributions",
        "compute the numbers behind the charts",
        report_distributions,
        *io_args,
    )
    add_job(
        "high-value", "export the high-value users", export_high_value_users, *io_args
    )
    add_job(
        "patterns", "mine all purchase patterns", mine_purchase_patterns, *catalog_args
    )
    add_job("archive", "archive all items by month", archive_purchases, *catalog_args)
    add_job(
        "revise-catalog",
        "correct the stored items",
        revise_catalog,
        "output",
        "catalog",
    )

    purchase_args = (*catalog_args, "date_formats")
    add_command(
        "store-items",
        "store the items and their counters",
        _store_items,
        *purchase_args,
    )
    add_command(
        "refresh-rules",
        "add to the stored baskets and mine them",
        _refresh_rules,
        *purchase_args,
    )
    add_command(
        "intake",
        "take in arriving files, and keep a ledger",
        _intake,
        *purchase_args,
        "every",
    )

    merge_parser = add_command(
        "merge-users", "keep a deduplicated user table current", _merge_users, *io_args
    )
    merge_parser.add_argument(
        "--initial", action="store_true", help="create the table from this input"
    )

    stream_parser = add_command(
        "stream", "follow a folder of files", _stream, *io_args, "date_formats", "every"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--catalog", help=_PATH_HELP["catalog"])
    stream_parser.add_argument(
        "--baseline", help="the user files that high-value thresholds come from"
    )

    analyse_parser = add_command(
        "analyse", "run one ready-made analysis", _analyse, "data"
    )
    analyse_parser.add_argument(
        "name", choices=get_analyses(), metavar="name", help="one of those below"
    )
    analyse_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    analyse_parser.epilog = "\n".join(
        f"{name:<28} {analysis.__doc__.replace('``', '')}"
        for name, analysis in get_analyses().items()
    )
    analyse_parser.add_argument(
        "--output", help="also publish the result there as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoplens").setLevel(logging.INFO)
    args.run(build_session(), args).show(args.show, truncate=60)

"""CLI with one subcommand per batch job, ``stream`` for streaming jobs and ``query`` for named queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wattshed.cleaning.vehicles import clean
from wattshed.history.versions import update_history
from wattshed.ingest.inspection import detect_header_drift, malformed_records
from wattshed.plans.analysis import run_analysis, run_reports
from wattshed.plans.consolidate import consolidate
from wattshed.plans.daily import DailyRun
from wattshed.plans.extract import run_extract
from wattshed.plans.load import reconcile, run_load
from wattshed.plans.model import run_merge, run_model
from wattshed.plans.salvage import run_salvage
from wattshed.plans.transform import run_backfill, run_quarantine, run_transform
from wattshed.quality.rules import GATE_RULES, Rule, load_rules, save_rules
from wattshed.quality.suggestions import (
    filter_accepted_snapshots,
    back_test,
    learn_rules,
)
from wattshed.quality.validation import QualityGateError
from wattshed.schema import SNAPSHOT_SCHEMA
from wattshed.session import get_or_create_session
from wattshed.sources.csv_blocks import read_folder_blocks
from wattshed.sources.csv_records import check_files, infer_column_types
from wattshed.sources.scratch import scratch_scope
from wattshed.sources.tables import read_parquet
from wattshed.sources.zones import LAKE_SETTING, Zones
from wattshed.star.build import MODEL_NAME_JOIN_KEY, VEHICLE_JOIN_KEY
from wattshed.star.repair import write_repaired_star
from wattshed.star.tables import read_star
from wattshed.streaming.arrivals import RawFileLander, SnapshotGate, watch_raw_folder
from wattshed.streaming.base import read_parquet_stream, watch_feed
from wattshed.streaming.catalogue import BrandReport, CurrentSpecs
from wattshed.streaming.feed import CleanUpdates, HourlyQuality, RangeAlerts
from wattshed.streaming.star import StarLoader

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "ingest",
    "cleaning",
    "quality",
    "star",
    "reports",
    "history",
    "matching",
    "learning",
    "plans",
)
GRAINS = {"model-name": MODEL_NAME_JOIN_KEY, "vehicle": VEHICLE_JOIN_KEY}
INSPECTIONS = {
    "malformed": malformed_records,
    "headers": lambda blocks_df: detect_header_drift(
        blocks_df.filter("first_record_no = 0")
    ),
    "types": lambda blocks_df: infer_column_types(
        check_files(blocks_df).sound_blocks()
    ),
}
STREAMS = {
    "raw-files": (RawFileLander, watch_raw_folder),
    "snapshots": (
        SnapshotGate,
        lambda spark, folder: read_parquet_stream(spark, folder, SNAPSHOT_SCHEMA),
    ),
    "clean-updates": (CleanUpdates, watch_feed),
    "current-specs": (CurrentSpecs, watch_feed),
    "brand-report": (BrandReport, watch_feed),
    "hourly-quality": (HourlyQuality, watch_feed),
    "range-alerts": (RangeAlerts, watch_feed),
    "star": (StarLoader, watch_feed),
}

EXIT_REJECTED = 3

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"wattshed.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_ARGUMENTS = {
    "root": {
        "help": "data root: the folder or URI that holds raw/ and the other zones"
    },
    "snapshots": {
        "help": "Parquet table of raw snapshots with row_id and snapshot_name columns"
    },
    "tables": {"help": "folder that holds the tables as <name>.parquet"},
    "watched": {"help": "folder in which the input arrives"},
    "folder": {"help": "folder in which the job keeps its tables"},
    "stored": {"help": "folder of the existing star"},
    "merged": {"help": "folder for the merged star"},
    "repaired": {"help": "folder for the repaired star and the facts set aside"},
    "rule_file": {"help": "JSON file to write, for use with --rules"},
    "report": {"choices": INSPECTIONS},
    "job": {"choices": STREAMS},
    "--lake": {
        "help": f"folder or URI of the data lake (default: the Spark setting {LAKE_SETTING})"
    },
    "--rules": {
        "help": "JSON file of quality rules to use instead of the built-in eight"
    },
    "--grain": {
        "choices": GRAINS,
        "default": "model-name",
        "help": "what a fact is matched to its model on",
    },
    "--only-changed": {
        "action": "store_true",
        "help": "extract only the datasets that are new or have changed",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--remember-ids": {
        "help": "how long repeats of a message are recognised, such as '14 days' (default: for ever)"
    },
    "--seed-star": {
        "help": "for the star job: folder of a star whose dimensions it starts from"
    },
    "--output": {
        "help": "write the result as a new Parquet table here instead of printing its first rows"
    },
}
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``_ARGUMENTS`` keys. Its docstring is the help text."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = arg_names
        return command

    return register


def _resolve_rules(spark: SparkSession, args: Namespace) -> Sequence[Rule]:
    return load_rules(spark, args.rules) if args.rules else GATE_RULES


@_register_command("root", "--lake", "--rules", "--grain", "--only-changed")
def _daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract, transform, model and load, resuming any interrupted run."""
    zones = Zones(args.root, args.lake)
    rules = _resolve_rules(spark, args)
    return DailyRun(
        spark,
        zones,
        rules=rules,
        match_on=GRAINS[args.grain],
        only_changed=args.only_changed,
    ).run()


@_register_command("root", "--lake", "--only-changed", "--output")
def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land each raw CSV dataset as Parquet and publish the raw zone."""
    return run_extract(
        spark, Zones(args.root, args.lake), only_changed=args.only_changed
    )


@_register_command("root", "--rules")
def _transform(spark: SparkSession, args: Namespace) -> None:
    """Clean and validate the latest raw snapshot."""
    run_transform(spark, Zones(args.root), _resolve_rules(spark, args))


@_register_command("root", "--grain")
def _model(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the latest processed snapshot."""
    run_model(spark, Zones(args.root), GRAINS[args.grain])


@_register_command("root", "--lake")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest processed snapshot to the data lake."""
    run_load(spark, Zones(args.root, args.lake))


@_register_command("root", "--output")
def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate reports from the star schema."""
    return run_analysis(spark, Zones(args.root))


@_register_command("root", "--output")
def _reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the transform, model and analyse stages."""
    return run_reports(spark, Zones(args.root))


@_register_command("root", "--output")
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and validate every raw snapshot."""
    return run_backfill(spark, Zones(args.root))


@_register_command("root", "--output")
def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process the latest snapshot's valid rows and quarantine the rest."""
    return run_quarantine(spark, Zones(args.root))


@_register_command("root", "--lake", "--output")
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the processed tables with their copies in the data lake."""
    return reconcile(spark, Zones(args.root, args.lake))


@_register_command("root", "report", "--output")
def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report malformed records, header drift or inferred types for the raw CSV files."""
    return INSPECTIONS[args.report](read_folder_blocks(spark, Zones(args.root).raw))


@_register_command("root")
def _consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine all raw CSV files into the cleaned table consolidated.parquet."""
    return consolidate(read_folder_blocks(spark, Zones(args.root).raw), args.root)


@_register_command("root", "--output")
def _salvage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover valid records from malformed CSV files and quarantine the rest."""
    return run_salvage(spark, Zones(args.root))


@_register_command("stored", "repaired", "--output")
def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a consistent copy of a star schema, without orphaned or duplicate facts."""
    return write_repaired_star(read_star(spark, args.stored), args.repaired)


@_register_command("root", "stored", "merged")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the latest processed snapshot into a star schema, preserving its surrogate keys."""
    run_merge(spark, Zones(args.root), args.stored, args.merged)


@_register_command("snapshots", "folder")
def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the version history with any snapshots not yet applied."""
    return update_history(read_parquet(spark, args.snapshots), args.folder)


@_register_command("snapshots", "rule_file", "--output")
def _learn_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn quality rules from the accepted snapshots."""
    cleaned_df = clean(read_parquet(spark, args.snapshots))
    rules = learn_rules(filter_accepted_snapshots(cleaned_df))
    save_rules(spark, args.rule_file, rules)
    return back_test(cleaned_df, rules)


@_register_command(
    "job", "watched", "folder", "--every", "--remember-ids", "--seed-star", "--output"
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job_cls, read_stream = STREAMS[args.job]
    job = job_cls(spark, args.folder, args.every, remember_ids_for=args.remember_ids)
    if args.seed_star and isinstance(job, StarLoader):
        star = read_star(spark, args.seed_star)
        job.seed(star.brands, star.models)
    job.start(read_stream(spark, args.watched)).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    return find_queries()[args.name](spark, args.tables)


def _configure_subparser(
    parser: ArgumentParser, command: Command, arg_names: Sequence[str]
) -> None:
    parser.set_defaults(run=command)
    for arg_name in arg_names:
        parser.add_argument(arg_name, **_ARGUMENTS[arg_name])


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="wattshed",
        description="A Spark warehouse for electric-vehicle specifications.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command, arg_names in _COMMANDS.items():
        name = command.__name__.strip("_").replace("_", "-")
        _configure_subparser(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
            arg_names,
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", metavar="name", required=True
    )
    for name, query in find_queries().items():
        description = inspect.getdoc(query)
        subparser = query_subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _configure_subparser(subparser, _query, ("tables", "--output"))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success or ``EXIT_REJECTED`` if the quality gate fails; other errors propagate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    spark = get_or_create_session(f"wattshed {args.command}")
    with scratch_scope(spark):
        try:
            result = args.run(spark, args)
        except QualityGateError as error:
            log.error("%s", error)
            return EXIT_REJECTED
        if getattr(args, "output", None):
            result.write.parquet(args.output)
        elif isinstance(result, DataFrame):
            result.show(50, truncate=60)
    return 0

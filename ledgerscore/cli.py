"""The command line: `python -m ledgerscore <command>`."""

import argparse
import difflib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from ledgerscore import workflows
from ledgerscore.functions.times import FRACTION_DIGITS
from ledgerscore.ledger.lines import LineStore
from ledgerscore.plans.catalog import JOBS
from ledgerscore.session import build_session
from ledgerscore.sources.exports import (
    read_export_files,
    read_export_lines,
    read_file_sizes,
    stream_export_lines,
)
from ledgerscore.sources.tables import Table, resolve_output_folder, publish
from ledgerscore.streaming.ledger import LineIngestion

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_REJECTIONS_SHOWN = 40
_SECONDS_BETWEEN_SIZE_CHECKS = 3_600


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the wallets of a folder of JSON exports, and write the scores and their report."""
    scoring = (
        workflows.score_files_of_unknown_types
        if args.discover_types
        else workflows.score_files
    )
    scoring(
        read_export_files(spark, args.input), args.output, args.strict, args.time_unit
    )
    _show_rejected(spark, args.output)
    if args.discover_types:
        _show_all(Table(spark, f"{args.output}/roles").read())
    report = Table(spark, f"{args.output}/report").read()
    _show_all(report.orderBy(desc("section"), col("item").try_cast("int"), "item"))
    _show_all(Table(spark, f"{args.output}/four_bands").read())
    print(f"The score files are listed in {args.output}/scores_csv/LATEST")


def scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths of the latest complete score files of an output folder, in wallet order."""
    print(*Table(spark, f"{args.output}/scores_csv").announced_paths(), sep="\n")


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a folder of JSON exports, and set the faulty ones aside."""
    files = read_export_files(spark, args.input)
    workflows.validate_files(files, args.output, args.strict, args.time_unit).groupBy(
        "status"
    ).count().show()
    _show_rejected(spark, args.output)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of JSON exports into a ledger table."""
    fields = StructType.fromDDL(args.fields) if args.fields else None
    files = read_export_files(spark, args.input)
    ledger = workflows.load_files(
        files, args.output, fields, args.strict, args.time_unit
    )
    _show_rejected(spark, args.output)
    ledger.printSchema()


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first records, column types and counts of a folder of JSON exports."""
    found = workflows.profile_files(
        read_export_files(spark, args.input), resolve_output_folder(spark, args.output)
    )
    _show_all(found.first_records)
    _show_all(found.column_types.orderBy("column_name"))
    _show_all(found.counts.orderBy("section", "item"))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new lines of a folder of JSON Lines exports into a ledger and a quarantine."""
    store = LineStore(spark, args.output)
    store.load_files(read_export_lines(spark, args.input), args.time_unit)
    store.all_lines().groupBy("status").count().show()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep loading the JSON Lines exports that arrive whole in a folder. It fails if one changes later."""
    lines = stream_export_lines(spark, args.input)
    job = LineIngestion(spark, args.output, args.time_unit)
    job.store.require_unchanged(read_file_sizes(spark, args.input))
    stream = job.start(lines, args.every)
    try:
        while not stream.awaitTermination(_SECONDS_BETWEEN_SIZE_CHECKS):
            job.store.require_unchanged(read_file_sizes(spark, args.input))
    finally:
        stream.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on a folder of Parquet tables, and write its result as the table `result`."""
    job, options = JOBS[args.job], dict(args.options)
    accepted = list(inspect.signature(job).parameters)[2:]
    if unknown := options.keys() - accepted:
        raise ValueError(f"{args.job} has no option {', '.join(sorted(unknown))}")
    folder = f"{args.output}/{args.job}"
    if "output_dir" in accepted:
        options["output_dir"] = folder
    publish(job(spark, args.input, **options), folder, "result").show(truncate=False)


def _show_all(rows: DataFrame) -> None:
    rows.show(rows.count(), truncate=False)


def _show_rejected(spark: SparkSession, output: str) -> None:
    rejected = (
        Table(spark, f"{output}/rejected_files").read().select("file_name", "status")
    )
    print(f"Rejected files: {rejected.count()}")
    rejected.orderBy("file_name").show(_MAX_REJECTIONS_SHOWN, truncate=False)


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not name=value with a JSON value"
        ) from None


def _job_name(name: str) -> str:
    if name not in JOBS:
        similar = (
            ", ".join(difflib.get_close_matches(name, JOBS)) or "the command 'jobs'"
        )
        raise argparse.ArgumentTypeError(f"no job is called {name!r}; try {similar}")
    return name


def _path(text: str) -> str:
    return text.rstrip("/") or text


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerscore")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, needs_output: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.add_argument(
            "--input", type=_path, required=True, help="the file or folder to read"
        )
        added.add_argument(
            "--output",
            type=_path,
            required=needs_output,
            help="the folder for the tables",
        )
        added.set_defaults(command=command)
        return added

    reading = {
        command: add(command) for command in (score, validate, load, ingest, watch)
    }
    for added in reading.values():
        added.add_argument(
            "--time-unit",
            choices=FRACTION_DIGITS,
            default="s",
            help="of numeric timestamps",
        )
    for command in (score, validate, load):
        reading[command].add_argument(
            "--strict", action="store_true", help="fail if any file is faulty"
        )
    reading[score].add_argument(
        "--discover-types",
        action="store_true",
        help="find the transaction types and their roles in the data",
    )
    reading[load].add_argument(
        "--fields",
        help="further columns, such as 'network string'; inferred if not given",
    )
    reading[watch].add_argument(
        "--every", default="1 minute", help="the time between batches"
    )
    add(profile, needs_output=False)
    listing = commands.add_parser("scores", help=scores.__doc__)
    listing.add_argument(
        "--output", type=_path, required=True, help="the folder that was scored into"
    )
    listing.set_defaults(command=scores)
    running = add(run)
    running.add_argument("job", type=_job_name)
    running.add_argument(
        "options", nargs="*", type=_option, help="name=value, with a JSON value"
    )
    commands.add_parser("jobs", help="List the named jobs.").set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, ParseException, ValueError) as error:
        print(f"ledgerscore: {error}", file=sys.stderr)
        return 1
    return 0

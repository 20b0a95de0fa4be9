"""Command-line interface. Commands exit with status 1 if a check fails and raise an error if they cannot run."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skytally.bronze.compaction import compact
from skytally.bronze.corrections import merge_corrections
from skytally.bronze.loader import BronzeLoader
from skytally.bronze.preflight import run_preflight
from skytally.bronze.reconcile import MATCH, reconcile
from skytally.bronze.run import run
from skytally.bronze.table import get_bronze_table
from skytally.bronze.validate import FAIL, build_validation_report
from skytally.catalog import QUERIES
from skytally.config import DEFAULT, Config
from skytally.functions.holidays import get_federal_holidays
from skytally.models.scoring import (
    score_deliveries,
    build_scoring_report,
    train_delay_model,
)
from skytally.months import Month
from skytally.schema import PUBLISHER_ALIASES
from skytally.session import get_session, enable_report_logging
from skytally.sources.drop import read_latest_records
from skytally.sources.workspace import checkpoint
from skytally.streaming.drops import start_file_ingest

MAX_DISPLAY_ROWS = 50


class JobContext(NamedTuple):
    """Parsed arguments and configuration for a command. The Spark session is created lazily."""

    args: argparse.Namespace
    config: Config

    @property
    def spark(self) -> SparkSession:
        return get_session(self.args.master, dict(self.args.conf))

    @property
    def loader(self) -> BronzeLoader:
        return BronzeLoader(get_bronze_table(self.spark, self.args.table), self.config)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    enable_report_logging()
    config = Config(
        airports=tuple(args.airports.split(",")),
        first_month=args.first_month,
        last_month=args.last_month,
        label_minutes=args.label_minutes,
        min_rows=args.min_rows,
        max_rows=args.max_rows,
        header_aliases=PUBLISHER_ALIASES if args.publisher_headers else (),
        ignore_header_case=args.publisher_headers,
        extra_columns=tuple(args.keep),
        keep_other_fields=args.keep_all,
    )
    failed = args.command(JobContext(args, config))
    return 1 if failed else 0


def _preflight(job: JobContext) -> bool:
    """Count the CSV files in a folder and validate the first one."""
    result = run_preflight(job.spark, job.args.folder, job.config)
    _print_fields(result._asdict())
    return FAIL in (result.files_status, result.sample_status)


def _run(job: JobContext) -> bool:
    """Build the bronze table from a folder of monthly files and validate it."""
    summary = run(job.spark, job.args.folder, job.args.table, job.config)
    _print_fields(summary._asdict())
    return summary.checks_failed > 0


def _load(job: JobContext) -> bool:
    """Build the bronze table from arbitrarily named CSV files and validate it."""
    job.loader.build_from(job.args.files)
    return _validate(job)


def _validate(job: JobContext) -> bool:
    """Validate an existing bronze table and summarize its scope, labels, cancellations, top origins and holidays."""
    validation, overview = build_validation_report(job.loader.table.read(), job.config)
    _print_fields(
        {
            check.check_name: f"{check.status} ({check.observed})"
            for check in validation.checks
        }
        | overview
    )
    return validation.count(FAIL) > 0


def _append(job: JobContext) -> None:
    """Append files that have not been loaded yet; this also resumes an interrupted load."""
    job.loader.add_new(job.args.folder, job.config.all_months)


def _reload(job: JobContext) -> None:
    """Replace the rows of reissued files."""
    job.loader.reload(job.args.folder, job.config.all_months)


def _merge(job: JobContext) -> None:
    """Merge a Parquet table of corrections into the bronze table."""
    merge_corrections(
        job.loader.table, job.spark.read.parquet(job.args.corrections), job.config
    )


def _compact(job: JobContext) -> bool:
    """Compact the bronze table into a small number of sorted files."""
    return _show_and_detect_failures(
        compact(job.loader.table),
        "NOT (rows_before <=> rows_after) OR unordered_rows > 0",
    )


def _recover(job: JobContext) -> None:
    """Complete an interrupted table rewrite. Every command that modifies the table does this first."""
    job.loader.table.recover()


def _reconcile(job: JobContext) -> bool:
    """Reconcile the bronze table with its source files; for duplicate file names, the last folder takes precedence."""
    source_df = read_latest_records(
        [job.loader.drop(folder) for folder in job.args.folders], job.config.all_months
    )
    return _show_and_detect_failures(
        reconcile(source_df, job.loader.table.read(), job.config),
        f"status != '{MATCH}'",
    )


def _watch(job: JobContext) -> None:
    """Stream new files from the given folders into the bronze table."""
    args = job.args
    start_file_ingest(
        args.folders, job.loader.table, args.progress, job.config, args.every
    ).awaitTermination()


def _train(job: JobContext) -> None:
    """Train a delay model on the bronze table and save it to a new path."""
    train_delay_model(job.loader.table.read(), job.args.model, job.config)


def _score(job: JobContext) -> None:
    """Score the new months in a folder with a saved model."""
    predictions_table = get_bronze_table(job.spark, job.args.predictions)
    score_deliveries(
        job.args.model,
        job.args.folder,
        job.config.new_months,
        predictions_table,
        job.config,
    )
    build_scoring_report(predictions_table.read()).orderBy("source_file").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _query(job: JobContext) -> None:
    """Run a named query on a folder of input tables."""
    query = QUERIES[job.args.name]
    query_kwargs = (
        {"config": job.config}
        if "config" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(job.spark, job.args.data_dir, **query_kwargs)
    if job.args.output:
        result_df.write.parquet(job.args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _list_queries(_job: JobContext) -> None:
    """List the named queries."""
    _print_fields(
        {name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()}
    )


def _list_holidays(job: JobContext) -> None:
    """List the dates treated as public holidays."""
    _print_fields(dict(get_federal_holidays(job.config.holiday_years)))


def _print_fields(fields: dict) -> None:
    for name, value in fields.items():
        print(f"{name}: {value}")


def _show_and_detect_failures(report_df: DataFrame, failure_condition: str) -> bool:
    """Display a report and return whether any row matches ``failure_condition``."""
    report_df = checkpoint(report_df)
    report_df.orderBy(report_df.columns[0]).show(MAX_DISPLAY_ROWS, truncate=False)
    return not report_df.where(failure_condition).isEmpty()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} has no equals sign")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Airline on-time records on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or a local one",
    )
    parser.add_argument(
        "--airports",
        default=",".join(DEFAULT.airports),
        help="the scope (default: %(default)s)",
    )
    parser.add_argument(
        "--first-month",
        type=Month.parse,
        default=DEFAULT.first_month,
        metavar="YYYY-MM",
    )
    parser.add_argument(
        "--last-month", type=Month.parse, default=DEFAULT.last_month, metavar="YYYY-MM"
    )
    parser.add_argument(
        "--label-minutes",
        type=float,
        default=DEFAULT.label_minutes,
        help="the delay that is late",
    )
    parser.add_argument(
        "--min-rows",
        type=int,
        default=DEFAULT.min_rows,
        help="the fewest rows that pass validation",
    )
    parser.add_argument(
        "--max-rows",
        type=int,
        default=DEFAULT.max_rows,
        help="the most rows that pass validation",
    )
    parser.add_argument(
        "--publisher-headers",
        action="store_true",
        help="also accept headers such as DayofMonth",
    )
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    parser.add_argument(
        "--keep",
        **key_value_kwargs,
        metavar="NAME=TYPE",
        help="keep a column beyond the standard ones",
    )
    parser.add_argument(
        "--keep-all",
        action="store_true",
        help="keep all other columns as text in other_fields",
    )
    parser.add_argument(
        "--conf", **key_value_kwargs, metavar="KEY=VALUE", help="a Spark setting"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[JobContext], bool | None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("preflight", _preflight, "folder")
    add_command("run", _run, "folder", "table")
    add_command("load", _load, "table").add_argument("files", nargs="+")
    add_command("validate", _validate, "table")
    add_command("append", _append, "folder", "table")
    add_command("reload", _reload, "folder", "table")
    add_command("merge", _merge, "corrections", "table")
    add_command("compact", _compact, "table")
    add_command("recover", _recover, "table")
    add_command("reconcile", _reconcile, "table").add_argument("folders", nargs="+")
    watch_parser = add_command("watch", _watch, "table", "progress")
    watch_parser.add_argument("folders", nargs="+")
    watch_parser.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    add_command("train", _train, "table", "model")
    add_command("score", _score, "model", "folder", "predictions")
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet table instead of showing some",
    )
    add_command("queries", _list_queries)
    add_command("holidays", _list_holidays)
    return parser

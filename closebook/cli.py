"""Command-line interface with one subcommand per job, plus ``sql`` for ad hoc queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from closebook.jobs import Job, discover_jobs
from closebook.operators.lines import QuoteConvention
from closebook.plans.load import reload_files
from closebook.plans.views import answer_sql
from closebook.quality.report import ChecksFailedError
from closebook.session import create_session
from closebook.sources.scratch import scratch_scope

EXIT_CHECKS_FAILED = 1
EXIT_MISSING_TABLE = 2

# argparse settings for each supported job parameter.
_OPTIONS = {
    "source": {
        "help": "folder of tables, target of a load, catalog:NAMESPACE or json:PATH"
    },
    "files": {"help": "a JSON file, or a folder of them"},
    "statement": {
        "help": "SQL over staged_<table>, ledger_posted_eur, pnl_monthly, load_log, ..."
    },
    "namespace": {"help": "catalog namespace in which to create lasting views"},
    "target": {"required": True, "help": "where the job keeps what it stores"},
    "quote": {
        "choices": get_args(QuoteConvention),
        "help": "how the exchange rates are quoted",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "posting time at which a first mart ends",
    },
    "pause_at": {
        "type": datetime.fromisoformat,
        "help": "commit once after this arrival time",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn from what lies before this day",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "a day in the first month to forecast",
    },
    "max_records": {"type": int, "help": "most records in one file"},
    "every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "files_per_batch": {"type": int, "help": "most files between two commits"},
    "recheck": {
        "action": "store_true",
        "help": "first release quarantined rows that now pass",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closebook", description="Run a general-ledger job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {
        **discover_jobs(),
        "reload_files": reload_files,
        "sql": answer_sql,
    }.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        _add_job_options(command, job)
        command.add_argument("--output", help="write the result to this new folder")
        command.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        command.add_argument(
            "--show", type=int, default=40, help="rows to print without --output"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if name == "strict":
            command.add_argument(
                "--lenient",
                dest=name,
                action="store_false",
                help="exit with 0 if checks fail",
            )
        elif parameter.default is parameter.empty:
            command.add_argument(name, **_OPTIONS[name])
        else:
            flag = "--" + name.replace("_", "-")
            command.add_argument(flag, default=parameter.default, **_OPTIONS[name])


@scratch_scope()
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = build_parser().parse_args(argv)
    param_names = list(inspect.signature(args.job).parameters)[1:]
    spark = spark or create_session(args.master)
    try:
        result = args.job(spark, **{name: getattr(args, name) for name in param_names})
    except ChecksFailedError as exc:
        _output_result(
            exc.report.orderBy("passed", "model", "check_name", "column_name"), args
        )
        print(exc, file=sys.stderr)
        return EXIT_CHECKS_FAILED
    except FileNotFoundError as exc:
        print(exc, file=sys.stderr)
        return EXIT_MISSING_TABLE
    _output_result(result, args)
    return 0


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(args.show, truncate=False)

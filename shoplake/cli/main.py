"""CLI entry point: parse the arguments, run the job and output its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.cli.commands import COMMANDS
from shoplake.cli.options import add_options, resolve_job_arguments, key_value
from shoplake.plans import runs
from shoplake.quality.validation import QualityGateError
from shoplake.session import build_session, object_store_settings
from shoplake.sources.scratch import working_tables
from shoplake.sources.tables import replace_table
from shoplake.streaming.runner import await_all

log = logging.getLogger(__name__)

# Exit codes. argparse uses 2 for usage errors.
EXIT_SUCCESS = 0
EXIT_GATE_FAILED = 1
EXIT_JOB_FAILED = 3

# Pipelines that report quality gate failures in their result, with a filter for the failed rows.
_GATE_FAILURE_CONDITIONS = {
    runs.run_gated: "status = 'failed'",
    runs.run_end_to_end: "NOT gate_passed",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return an exit code that distinguishes quality failures from job errors."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    s3_conf = object_store_settings(options.s3_endpoint) if options.s3_endpoint else {}
    spark = build_session(f"shoplake {options.command}", s3_conf | dict(options.conf))
    try:
        with working_tables(spark):
            return _run_job(COMMANDS[options.command], options, spark)
    except QualityGateError as error:
        log.error("%s", error)
        return EXIT_GATE_FAILED
    except Exception:
        log.exception("%s failed.", options.command)
        return EXIT_JOB_FAILED


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="shoplake", description="A shop's customer lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        add_options(subparser, job)
        _add_shared_options(subparser)
    return parser


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of every command")
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": key_value,
        "metavar": "KEY=VALUE",
    }
    group.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    group.add_argument(
        "--source-option",
        **key_value_kwargs,
        help="an option for topics and file streams",
    )
    group.add_argument(
        "--s3-endpoint", help="URL of the S3-compatible store behind s3a:// paths"
    )
    group.add_argument(
        "--output", help="store the result as Parquet instead of showing its start"
    )


def _run_job(job: Callable, options: argparse.Namespace, spark: SparkSession) -> int:
    result = job(**resolve_job_arguments(job, options, spark))
    _output_result(result, options.output)
    if (
        job in _GATE_FAILURE_CONDITIONS
        and not result.filter(_GATE_FAILURE_CONDITIONS[job]).isEmpty()
    ):
        return EXIT_GATE_FAILED
    return EXIT_SUCCESS


def _output_result(result: object, output_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        await_all(result)
    elif not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        replace_table(result, output_path)
    else:
        result.show(truncate=80)

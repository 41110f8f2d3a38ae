"""Generate CLI options from job signatures and resolve option values to job arguments.

Both steps are driven by type annotations. Inputs such as `Silver` or `MessageStream` are passed as
locations and loaded here, so the jobs themselves only receive DataFrames.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from types import UnionType
from typing import NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.ml.registry import ModelRegistry
from shoplake.plans.lake import Lake
from shoplake.sources.database import SETTINGS_PREFIX, Database
from shoplake.sources.lines import (
    read_csv_files,
    read_exports,
    read_lines,
    stream_lines,
)
from shoplake.sources.tables import read_table, stream_table
from shoplake.sources.topics import Topic, open_topic, union_sources
from shoplake.sources.versioned import VersionedTable
from shoplake.streaming.customers import read_latest_customers
from shoplake.streaming.runner import AVAILABLE_NOW, Trigger


@dataclass(frozen=True)
class _InputResolver:
    """Resolves CLI option values to the inputs that a job expects."""

    spark: SparkSession
    source_options: Mapping[str, str]

    def exports(self, folder: str) -> DataFrame:
        return read_exports(self.spark, folder)

    def csv_files(self, folders: Sequence[str]) -> DataFrame:
        return reduce(
            DataFrame.union, [read_csv_files(self.spark, folder) for folder in folders]
        )

    def source_customers(self, location: str) -> DataFrame:
        if not location.startswith("table:"):
            return read_table(
                self.spark, location, schemas.string_ddl(schemas.CUSTOMER_FIELDS)
            )
        database = Database.from_session(self.spark)
        table = location.removeprefix("table:")
        if database is None:
            raise ValueError(f"Set {SETTINGS_PREFIX}url to read the table {table}.")
        return database.extract(self.spark, table, schemas.CUSTOMER_FIELDS)

    def topic(self, location: str) -> Topic:
        return open_topic(location, self.source_options)

    def messages(self, location: str) -> DataFrame:
        return self.topic(location).read(self.spark)

    def message_stream(self, location: str) -> DataFrame:
        return self.topic(location).stream(self.spark)

    def sourced_messages(self, topics: Sequence[tuple[str, str]]) -> DataFrame:
        return union_sources(
            {name: self.messages(location) for name, location in topics}
        )

    def sourced_stream(self, topics: Sequence[tuple[str, str]]) -> DataFrame:
        return union_sources(
            {name: self.message_stream(location) for name, location in topics}
        )

    def bronze(self, folders: Sequence[str]) -> DataFrame:
        return reduce(
            DataFrame.union, [read_lines(self.spark, folder) for folder in folders]
        )

    def bronze_stream(self, folder: str) -> DataFrame:
        return stream_lines(self.spark, folder, **self.source_options)

    def silver(self, path: str) -> DataFrame:
        return read_table(self.spark, path, schemas.SILVER_SCHEMA)

    def stored_silver(self, path: str) -> DataFrame:
        return read_table(self.spark, path)

    def silver_stream(self, path: str) -> DataFrame:
        return stream_table(
            self.spark, path, schemas.SILVER_SCHEMA, **self.source_options
        )

    def latest_customers(self, path: str) -> DataFrame:
        return read_latest_customers(self.spark, path)

    def requests(self, path: str) -> DataFrame:
        return read_table(self.spark, path, schemas.REQUEST_SCHEMA)

    def request_stream(self, path: str) -> DataFrame:
        return stream_table(
            self.spark, path, schemas.REQUEST_SCHEMA, **self.source_options
        )

    def versioned_table(self, root: str) -> VersionedTable:
        return VersionedTable(self.spark, root)

    def registry(self, root: str) -> ModelRegistry:
        return ModelRegistry.from_session(self.spark, root)

    def lake(self, root: str) -> Lake:
        return Lake.under(self.spark, root)

    def trigger(self, interval: str) -> Trigger:
        return AVAILABLE_NOW if interval == "drain" else {"processingTime": interval}


def key_value(text: str) -> tuple[str, str]:
    """Parse a KEY=VALUE option into a (key, value) pair."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


class _InputSpec(NamedTuple):
    """The resolver method and argparse settings for one parameter type."""

    open: Callable
    help: str
    nargs: str | None = None
    type: Callable = str


_TOPIC_HELP = "kafka://host:port/topic, or a folder of archived messages"
_NAMED_TOPICS_HELP = "NAME=TOPIC for each topic"
_INPUT_SPECS = {
    schemas.CsvLines: _InputSpec(_InputResolver.exports, "folder of CSV exports"),
    schemas.CsvFiles: _InputSpec(
        _InputResolver.csv_files, "one or more folders of CSV exports", "+"
    ),
    schemas.SourceCustomers: _InputSpec(
        _InputResolver.source_customers, "Parquet folder, or table:NAME"
    ),
    schemas.Messages: _InputSpec(_InputResolver.messages, _TOPIC_HELP),
    schemas.MessageStream: _InputSpec(_InputResolver.message_stream, _TOPIC_HELP),
    schemas.MultiTopicMessages: _InputSpec(
        _InputResolver.sourced_messages, _NAMED_TOPICS_HELP, "+", key_value
    ),
    schemas.MultiTopicStream: _InputSpec(
        _InputResolver.sourced_stream, _NAMED_TOPICS_HELP, "+", key_value
    ),
    schemas.BronzeLines: _InputSpec(
        _InputResolver.bronze, "one or more bronze folders", "+"
    ),
    schemas.BronzeStream: _InputSpec(_InputResolver.bronze_stream, "bronze folder"),
    schemas.Silver: _InputSpec(_InputResolver.silver, "silver table"),
    schemas.StoredSilver: _InputSpec(_InputResolver.stored_silver, "silver table"),
    schemas.SilverStream: _InputSpec(
        _InputResolver.silver_stream, "silver table that is only appended to"
    ),
    schemas.LatestCustomers: _InputSpec(
        _InputResolver.latest_customers, "table of stream-latest-customers"
    ),
    schemas.Requests: _InputSpec(
        _InputResolver.requests, "Parquet table of scoring requests"
    ),
    schemas.RequestStream: _InputSpec(
        _InputResolver.request_stream, "Parquet folder of scoring requests"
    ),
    Topic: _InputSpec(_InputResolver.topic, _TOPIC_HELP),
    VersionedTable: _InputSpec(
        _InputResolver.versioned_table, "folder of a versioned table"
    ),
    ModelRegistry: _InputSpec(_InputResolver.registry, "folder of the model registry"),
    Lake: _InputSpec(_InputResolver.lake, "root folder of the lake"),
    Trigger: _InputSpec(
        _InputResolver.trigger, "time between batches, like '30 seconds', or 'drain'"
    ),
}
_SESSION_PROVIDERS = {
    SparkSession: lambda spark: spark,
    Database | None: Database.from_session,
}


def add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter that the Spark session does not supply."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation not in _SESSION_PROVIDERS:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )


def resolve_job_arguments(
    job: Callable, options: argparse.Namespace, spark: SparkSession
) -> dict:
    """Build the job's keyword arguments. Omitted options fall back to the job's defaults."""
    resolver = _InputResolver(spark, dict(options.source_option))
    arguments = {}
    for name, parameter in inspect.signature(job).parameters.items():
        annotation = parameter.annotation
        value = getattr(options, name, None)
        if annotation in _SESSION_PROVIDERS:
            arguments[name] = _SESSION_PROVIDERS[annotation](spark)
        elif value is not None:
            arguments[name] = (
                _INPUT_SPECS[annotation].open(resolver, value)
                if annotation in _INPUT_SPECS
                else value
            )
    return arguments


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    if annotation in _INPUT_SPECS:
        spec = _INPUT_SPECS[annotation]
        return {
            "required": required,
            "help": spec.help,
            "nargs": spec.nargs,
            "type": spec.type,
        }
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "required": required,
        "help": None if required else f"default: {parameter.default}",
        "nargs": "+" if get_origin(annotation) is Sequence else None,
        "type": (
            get_args(annotation)[0]
            if get_origin(annotation) in (Sequence, UnionType)
            else annotation
        ),
    }

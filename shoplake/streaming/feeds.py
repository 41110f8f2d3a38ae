"""Stateless streaming jobs that extract rows from CDC topics or display their messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from shoplake.changes.envelope import after_images
from shoplake.functions.json_layout import indent_json
from shoplake.functions.json_text import is_json_value, utf8_text
from shoplake.functions.values import evaluate_once
from shoplake.schemas import MESSAGE_POSITION, MessageStream, MultiTopicStream
from shoplake.streaming.runner import EVERY_30_SECONDS, Trigger
from shoplake.streaming.sinks import append_rows

VIEW_SCHEMA = (
    "source_table string, partition_no int, msg_offset bigint, topic string, msg_key string, "
    "status string, pretty_value string"
)


def unpack_changes(
    messages: MessageStream,
    fields: Sequence[str],
    sink_path: str,
    sink_format: str = "parquet",
    drop_empty: bool = False,
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Append the after-image of each CDC event to a sink."""
    return append_rows(
        after_images(messages, fields, drop_empty), sink_path, trigger, sink_format
    )


def message_view(messages: DataFrame) -> DataFrame:
    """Return each message's position, key, parse `status` and, if JSON, pretty-printed value."""
    status = (
        when(isnull("msg_value"), "empty")
        .when(is_json_value(utf8_text("msg_value")), "json")
        .otherwise("unreadable")
    )
    pretty_value = indent_json(expr("if(status = 'json', string(msg_value), NULL)"))
    return evaluate_once(messages, "status", status).select(
        "source_table",
        *MESSAGE_POSITION,
        "topic",
        "msg_key",
        "status",
        pretty_value.alias("pretty_value"),
    )


def view_topics(
    messages: MultiTopicStream,
    sink_path: str,
    sink_format: str = "console",
    trigger: Trigger = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Stream messages from multiple topics to a sink with their JSON values pretty-printed."""
    return append_rows(message_view(messages), sink_path, trigger, sink_format)

"""The change envelope: `{"payload": {"before", "after", "source": {"lsn", "ts_ms"}, "op"}}`.

`op` is c (create), r (snapshot row), u (update) or d (delete). The log position `lsn` orders the
changes of a table; offsets do not, because changes arrive late, twice and out of order. Row fields
are kept as exact text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, shiftright

from shoplake.functions.json_text import parse_objects, utf8_text
from shoplake.operators.dedupe import latest_per_key
from shoplake.schemas import MESSAGE_POSITION, string_struct

CHANGE_ORDER = ("lsn", *MESSAGE_POSITION)

_LSN_BLOCK_BITS = 24
_ERROR_REASON_SQL = """
    CASE WHEN envelope IS NULL THEN 'unreadable'
         WHEN envelope.payload IS NULL THEN 'no_payload'
         WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
         WHEN lsn IS NULL OR commit_ms IS NULL THEN 'no_position'
         WHEN id IS NULL THEN 'no_id' END
"""


def after_images(
    messages: DataFrame, fields: Sequence[str], drop_empty: bool = False
) -> DataFrame:
    """Extract each message's after image as string columns. Supports streaming DataFrames.

    A message with no after image, such as a delete or a malformed value, yields a row of nulls
    unless `drop_empty` is set.
    """
    envelope_type = f"struct<payload struct<after {string_struct(fields)}>>"
    verbatim_paths = [f"payload.after.{name}" for name in fields]
    parsed = parse_objects(
        messages, utf8_text("msg_value"), envelope_type, "envelope", verbatim_paths
    )
    if drop_empty:
        parsed = parsed.filter("envelope.payload.after IS NOT NULL")
    return parsed.select("envelope.payload.after.*")


def parse_envelopes(
    messages: DataFrame,
    fields: Sequence[str] = ("id",),
    before_fields: Sequence[str] = ("id",),
) -> DataFrame:
    """Add `id`, `lsn`, `commit_ms`, `op`, `before`, `after` and `fault` to every message.

    `fault` is the first validation error, or null for a valid change. `after` holds `fields` and
    `before` holds `before_fields`. Both must include `id`; fewer fields make parsing cheaper.
    """
    payload_type = (
        f"struct<before {string_struct(before_fields)}, after {string_struct(fields)}, "
        "source struct<lsn bigint, ts_ms bigint>, op string>"
    )
    verbatim_paths = [f"payload.after.{name}" for name in fields]
    verbatim_paths += [f"payload.before.{name}" for name in before_fields]
    parsed = parse_objects(
        messages,
        utf8_text("msg_value"),
        f"struct<payload {payload_type}>",
        "envelope",
        verbatim_paths,
    )
    return (
        parsed.select("*", "envelope.payload.*")
        .selectExpr("*", "source.lsn", "source.ts_ms AS commit_ms")
        .withColumn("id", expr("if(op = 'd', before.id, after.id)"))
        .withColumn("fault", expr(_ERROR_REASON_SQL))
        .drop("envelope", "source")
    )


def parse_changes(
    messages: DataFrame, fields: Sequence[str] = ("id",), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid CDC message, including redeliveries. Supports streaming DataFrames.

    The columns are `id`, the other `fields` from the after image, `op`, `lsn`, `commit_ms`, the
    message position, and those in `keep`: message columns, or `before` for the before image.
    """
    before_fields = fields if "before" in keep else ["id"]
    after_cols = [f"after.{name}" for name in fields if name != "id"]
    valid = parse_envelopes(messages, fields, before_fields).filter("fault IS NULL")
    return valid.select(
        "id", *after_cols, "op", "lsn", "commit_ms", *MESSAGE_POSITION, *keep
    )


def created_rows(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return `fields` and `commit_ms` for every create event, including redeliveries.

    Supports streaming DataFrames.
    """
    text = col("msg_value").cast("string")
    # Prefilter to avoid needless parsing. JSON encodes the op as a literal or a Unicode escape.
    candidates = messages.filter(text.contains('"c"') | text.contains(r"\u0063"))
    return (
        parse_changes(candidates, fields)
        .filter("op = 'c'")
        .select(*fields, "commit_ms")
    )


def deduplicate_changes(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate on `id` and `lsn`, keeping the last message by topic position."""
    return latest_per_key(changes, ["id", "lsn"], MESSAGE_POSITION, **aggregates)


def last_changes(changes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest change for each id, which may be a delete."""
    return latest_per_key(changes, ["id"], CHANGE_ORDER, **aggregates)


def current_rows(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the current state of the source table after applying all changes in `messages`."""
    return (
        last_changes(parse_changes(messages, fields))
        .filter("op != 'd'")
        .select(*fields)
    )


def lsn_block() -> Column:
    """Bucket LSNs into 16 MB blocks, so that a hot id's changes can be split across tasks."""
    return shiftright("lsn", _LSN_BLOCK_BITS)

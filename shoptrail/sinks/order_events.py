"""Append order events to a text log or to JSON Lines files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json

from shoptrail.functions.times import format_utc
from shoptrail.order_model import EVENT_NAMES, JSON_DATE_FORMAT, JSON_FIELDS
from shoptrail.sources.log_header import TIME_FORMAT

_JSON_OPTIONS = {
    "timestampFormat": JSON_DATE_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def _payload_fields() -> list[Column]:
    return [col(column).alias(field) for column, field in JSON_FIELDS.items()]


def append_event_json(events: DataFrame, folder: str) -> None:
    """Append one JSON line per event to ``folder``. Null fields are omitted, leaving only those that apply."""
    events.select(*_payload_fields()).write.mode("append").options(
        **_JSON_OPTIONS
    ).json(str(folder))


def append_event_log(
    events: DataFrame,
    folder: str,
    pid: int | Column = 1,
    thread: str | Column = "thread-0",
) -> None:
    """Append one log line per event to ``folder``, using ``logged_at`` as the timestamp.

    Events whose name isn't one of the five order stages are skipped, since log readers could not decode them.
    """
    pid_text = lit(pid).cast("string")
    header = [
        format_utc("logged_at", TIME_FORMAT),
        " INFO ",
        pid_text,
        " --- [",
        thread,
        "] ",
    ]
    payload = to_json(struct(*_payload_fields()), _JSON_OPTIONS)
    line = concat(*map(lit, header), col("event_name"), lit(":"), payload)
    events.filter(col("event_name").isin(EVENT_NAMES)).select(line).write.mode(
        "append"
    ).text(str(folder))

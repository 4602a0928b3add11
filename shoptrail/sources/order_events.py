"""Parse order events from JSON lines and from text logs in the format ``<header> <event name>:<JSON>``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shoptrail.functions.logic import all_of, let
from shoptrail.functions.strict_json import parse_object
from shoptrail.functions.times import reinterpret_in_timezone
from shoptrail.operators.evaluation import with_columns_evaluated_once
from shoptrail.order_model import (
    CREATED,
    DATE_COLUMNS,
    EVENT_NAMES,
    ITEM_TYPE,
    JSON_FIELDS,
    REQUIRED_COLUMNS,
    STAGES,
)
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.json_records import bind_variant_fields, with_variant_fields
from shoptrail.sources.log_header import split_log_line

_NAME_PATTERN = r"([\w$]++):"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"

_REQUIRED_FIELDS = [JSON_FIELDS[column] for column in REQUIRED_COLUMNS]
_PAYLOAD_SCHEMA = ", ".join(
    f"{field} array<{ITEM_TYPE}>" if field == "items" else f"{field} string"
    for field in JSON_FIELDS.values()
)


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse event log lines into header fields, ``envelope_name`` and ``payload``, dropping those with no envelope."""
    return _with_envelope(lines).filter(col("logged_at").isNotNull()).drop("line")


def classify_order_json(lines: DataFrame) -> DataFrame:
    """Add the event columns and a ``reason``: ``bad_json``, ``missing_field``, ``bad_value`` or null."""
    return _with_parsed_event(lines, col("line"))


def parse_order_json(
    lines: DataFrame, bad_lines: BadLinePolicy = DROP, source_zone: str = "UTC"
) -> DataFrame:
    """Parse JSON lines into typed events, matching fields by name.

    Set ``source_zone`` for producers that write local timestamps with a ``Z`` suffix.
    """
    events = bad_lines.apply(classify_order_json(lines))
    if source_zone == "UTC":
        return events
    return events.withColumns(
        {name: reinterpret_in_timezone(col(name), source_zone) for name in DATE_COLUMNS}
    )


def bind_order_json(
    lines: DataFrame,
    schema: str,
    optional: Collection[str] = (),
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Conform valid JSON events to a custom DDL ``schema`` whose field names match the payload.

    Types are inferred from the data and fields are matched by name, so the schema may include non-standard fields
    and wider types than the source uses. See ``bind_variant_fields`` for the rejection rules.
    """
    classified_df = classify_order_json(lines).select(*lines.columns, "reason")
    return bind_variant_fields(
        with_variant_fields(classified_df, schema), schema, optional, bad_lines
    )


def classify_order_log(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``envelope_name``, the event columns and a ``reason``.

    The envelope name determines the stage, and fields of other stages are set to null. The rejection reasons are
    those for JSON lines, plus ``no_envelope`` and ``unknown_name``.
    """
    name = col("envelope_name")
    column_stages = {stage.date_column: stage for stage in STAGES} | {
        "customer_id": CREATED,
        "order_items": CREATED,
    }
    stage_fields = {
        column: when(name == stage.event_name, col(column))
        for column, stage in column_stages.items()
    }
    reason = (
        when(col("logged_at").isNull(), "no_envelope")
        .when(~name.isin(EVENT_NAMES), "unknown_name")
        .otherwise(col("reason"))
    )
    events = _with_parsed_event(_with_envelope(lines), col("payload")).withColumns(
        stage_fields
    )
    return events.select(
        *lines.columns,
        "logged_at",
        "envelope_name",
        *JSON_FIELDS,
        reason.alias("reason"),
    )


def parse_order_log(lines: DataFrame, bad_lines: BadLinePolicy = DROP) -> DataFrame:
    """Parse the text log into typed events, with the header timestamp as ``logged_at``."""
    return bad_lines.apply(classify_order_log(lines)).drop("envelope_name")


def _with_envelope(lines: DataFrame) -> DataFrame:
    return split_log_line(lines, _NAME_PATTERN, "envelope_name", "payload")


def _with_parsed_event(df: DataFrame, payload: Column) -> DataFrame:
    raw_fields = {
        column: col(f"_payload.{field}") for column, field in JSON_FIELDS.items()
    }
    dates = {column: _date(raw_fields[column]) for column in DATE_COLUMNS}
    has_required = all_of(raw_fields[column].isNotNull() for column in REQUIRED_COLUMNS)
    has_valid_dates = all_of(
        raw_fields[column].isNull() | date.isNotNull() for column, date in dates.items()
    )
    reason = when(has_required & has_valid_dates, None).otherwise(
        _rejection_reason(payload)
    )
    parsed_df = with_columns_evaluated_once(
        df, _payload=parse_object(payload, _PAYLOAD_SCHEMA)
    )
    return parsed_df.withColumns({**raw_fields, **dates, "reason": reason}).drop(
        "_payload"
    )


def _date(text: Column) -> Column:
    return when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp"))


def _rejection_reason(payload: Column) -> Column:
    """Return the reason a payload was rejected. Only rejected payloads incur this second, more permissive parse."""

    def classify_error(parsed: Column) -> Column:
        has_required = all_of(
            parsed[name].cast("string").isNotNull() for name in _REQUIRED_FIELDS
        )
        return (
            when(parsed.isNull(), "bad_json")
            .when(has_required, "bad_value")
            .otherwise("missing_field")
        )

    return let(
        parse_object(
            payload, ", ".join(f"{name} variant" for name in _REQUIRED_FIELDS)
        ),
        classify_error,
    )

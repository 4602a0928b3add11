"""Parse visit logs (``<time> <client> <product>``) and purchase logs (``<time> <client> <product> <process>``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, get, lit, when

from shoptrail.functions.logic import all_of
from shoptrail.functions.text import split_fields
from shoptrail.functions.times import parse_utc
from shoptrail.operators.evaluation import with_columns_evaluated_once
from shoptrail.sources.bad_lines import DROP, BadLinePolicy

TIME_FORMAT = "dd.MM.yyyy HH:mm:ss"
VISIT_FIELDS = ("client_id", "product_id")
PURCHASE_FIELDS = (*VISIT_FIELDS, "process_id")

_TIME_PATTERN = r"\A\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d(?: |\z)"
_TIME_FIELD_COUNT = 2


def _classify(lines: DataFrame, kind: str, id_columns: Sequence[str]) -> DataFrame:
    line = col("line")
    day = line.substr(1, 2)
    month = line.substr(4, 2)
    year = line.substr(7, 4)
    time_part = line.substr(11, 9)
    event_time = when(
        line.rlike(_TIME_PATTERN),
        parse_utc(concat(concat_ws("-", year, month, day), time_part)),
    )
    parsed_df = with_columns_evaluated_once(
        lines,
        happened_at=event_time,
        _fields=split_fields(line, " ", _TIME_FIELD_COUNT + len(id_columns)),
    )
    ids = {
        name: get("_fields", index)
        for index, name in enumerate(id_columns, start=_TIME_FIELD_COUNT)
    }
    reason = (
        when(col("happened_at").isNull(), "bad_time")
        .when(all_of(value != "" for value in ids.values()), None)
        .otherwise("missing_field")
    )
    return (
        parsed_df.select(lit(kind).alias("kind"), "*")
        .withColumns({**ids, "reason": reason})
        .drop("_fields")
    )


def classify_visits(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``happened_at``, ``client_id``, ``product_id`` and ``reason``."""
    return _classify(lines, "visit", VISIT_FIELDS)


def classify_purchases(lines: DataFrame) -> DataFrame:
    """Add the same columns as :func:`classify_visits`, plus ``process_id``."""
    return _classify(lines, "purchase", PURCHASE_FIELDS)


def parse_visits(lines: DataFrame, bad_lines: BadLinePolicy = DROP) -> DataFrame:
    """Parse a visit log into typed records."""
    return bad_lines.apply(classify_visits(lines))


def parse_purchases(lines: DataFrame, bad_lines: BadLinePolicy = DROP) -> DataFrame:
    """Parse a purchase log into typed records."""
    return bad_lines.apply(classify_purchases(lines))


def parse_clickstream(
    visit_lines: DataFrame, purchase_lines: DataFrame, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Parse visits and purchases into a single DataFrame, with the event type in ``kind``."""
    visits = classify_visits(visit_lines)
    purchases = classify_purchases(purchase_lines)
    return bad_lines.apply(visits.unionByName(purchases, allowMissingColumns=True))

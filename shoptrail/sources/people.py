"""Parse person and employee records from comma-separated, semicolon-separated and JSON lines."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.logic import let
from shoptrail.functions.strict_json import parse_any_object, parse_object
from shoptrail.functions.text import (
    null_if_empty,
    small_integer,
    split_fields,
    trim_blanks,
)
from shoptrail.operators.evaluation import with_columns_evaluated_once
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.json_records import (
    INT,
    NULL,
    STRING,
    bind_variant_fields,
    kind_of,
    with_variant_fields,
)

PERSON_SCHEMA = "name string, age bigint"
_LARGEST_INTEGER = 999_999_999


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _parse_delimited_person(line: Column, separator: str, has_job: bool) -> Column:
    def build_person(fields: Column) -> Column:
        age = small_integer(trim_blanks(get(fields, 1)))
        return _build_struct(
            name=fields[0],
            age=age,
            job=when(lit(has_job), null_if_empty(trim_blanks(get(fields, 2)))),
            reason=when(size(fields) < 2, "missing_field").when(
                age.isNull(), "bad_value"
            ),
        )

    return let(split_fields(line, separator, 3), build_person)


def _parse_json_person(line: Column, numeric_field: str) -> Column:
    def build_person(parsed: Column) -> Column:
        value = parsed[numeric_field]
        in_range = value.isNull() | value.between(-_LARGEST_INTEGER, _LARGEST_INTEGER)
        parse_error = when(parse_any_object(line).isNull(), "bad_json").otherwise(
            "bad_value"
        )
        return _build_struct(
            name=parsed["name"],
            **{numeric_field: value},
            job=lit(None).cast("string"),
            reason=when(parsed.isNull() | ~in_range, parse_error),
        )

    return let(parse_object(line, f"name string, {numeric_field} bigint"), build_person)


PEOPLE_FEEDS: dict[str, Callable[[Column], Column]] = {
    "people_txt": lambda line: _parse_delimited_person(line, ",", has_job=False),
    "people_csv": lambda line: _parse_delimited_person(line, ";", has_job=True),
    "people_json": lambda line: _parse_json_person(line, "age"),
}


def _with_struct_fields(lines: DataFrame, record: Column) -> DataFrame:
    return with_columns_evaluated_once(lines, _record=record).select(
        *lines.columns, "_record.*"
    )


def classify_people(lines: DataFrame, feed: str) -> DataFrame:
    """Add ``name``, ``age``, ``job`` and ``reason`` to lines in one of the ``PEOPLE_FEEDS`` formats."""
    return _with_struct_fields(lines, PEOPLE_FEEDS[feed](col("line")))


def parse_people(
    lines: DataFrame, feed: str = "people_txt", bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Parse a single feed into typed person records. Ages and jobs are trimmed; names are left unchanged."""
    return bad_lines.apply(classify_people(lines, feed))


def parse_people_feeds(lines: DataFrame, bad_lines: BadLinePolicy = DROP) -> DataFrame:
    """Parse person records in one pass, selecting each line's parser by its ``feed``. Unknown feeds are dropped."""
    feed = col("feed")
    record = coalesce(
        *(
            when(feed == name, parser(col("line")))
            for name, parser in PEOPLE_FEEDS.items()
        )
    )
    return bad_lines.apply(
        _with_struct_fields(lines.filter(feed.isin(*PEOPLE_FEEDS)), record)
    )


def parse_people_inferring_schema(
    lines: DataFrame, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Parse person records from JSON lines with an inferred schema, then conform them to ``PERSON_SCHEMA``.

    Each line is parsed once. Invalid lines are excluded before inference; otherwise a single fractional age would
    change the column type.
    """
    name = col("written.name")
    age = col("written.age")
    in_range = coalesce(
        age.try_cast("bigint").between(-_LARGEST_INTEGER, _LARGEST_INTEGER), lit(True)
    )
    is_valid = (
        kind_of(name).isin(0, NULL, STRING) & kind_of(age).isin(0, NULL, INT) & in_range
    )
    parsed_df = with_variant_fields(lines, PERSON_SCHEMA)
    classified_df = parsed_df.withColumn(
        "reason", coalesce("reason", when(~is_valid, "bad_value"))
    )
    return bind_variant_fields(
        classified_df, PERSON_SCHEMA, optional=("name", "age"), bad_lines=bad_lines
    )


def parse_employees(lines: DataFrame, bad_lines: BadLinePolicy = DROP) -> DataFrame:
    """Parse each employee's ``name`` and ``salary`` from JSON lines."""
    return bad_lines.apply(
        _with_struct_fields(lines, _parse_json_person(col("line"), "salary")).drop(
            "job"
        )
    )


def parse_string_columns(
    lines: DataFrame, column_names: Sequence[str], separator: str = ","
) -> DataFrame:
    """Split each line into nullable string columns, using a schema built from ``column_names`` at runtime.

    Fields after the first are trimmed, missing fields are null and extra fields are ignored.
    """
    schema = StructType(
        [StructField(name, StringType(), nullable=True) for name in column_names]
    )
    fields = split_fields(col("line"), separator, len(column_names))
    values = [
        fields[0],
        *(trim_blanks(get(fields, index)) for index in range(1, len(column_names))),
    ]
    return lines.select(struct(*values).cast(schema).alias("record")).select("record.*")

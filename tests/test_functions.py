from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.functions import strict_json, text, times
from shoptrail.functions.records import format_labelled_field
from shoptrail.operators.lookup import create_dataframe
from tests.helpers import collect_dicts, to_sorted_tuples, parse_utc


def assert_maps(spark, data_type, column_fn, expected: dict):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    df = create_dataframe(spark, [(value,) for value in expected], f"x {data_type}")
    assert {
        row["x"]: row["y"]
        for row in collect_dicts(df.withColumn("y", column_fn(col("x"))))
    } == expected


def test_elapsed_days_truncates_toward_zero_across_dst(spark):
    start = parse_utc("2024-03-09 12:00")
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    expected = {
        start + day: 1,
        start + day - microsecond: 0,
        start - day + microsecond: 0,
        start - day: -1,
        None: None,
    }
    assert_maps(
        spark, "timestamp", lambda end: times.elapsed_days(lit(start), end), expected
    )


def test_parse_utc_returns_null_for_invalid_timestamps(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    expected = {
        "2024-03-10 02:30:00.001": parse_utc("2024-03-10 02:30:00.001")
    } | dict.fromkeys(invalid)
    assert_maps(spark, "string", times.parse_utc, expected)


def test_dst_gaps_and_overlaps_use_standard_offset(spark):
    local_to_utc = {
        "2024-03-30 12:00": "2024-03-30 11:00",
        "2024-03-31 02:30": "2024-03-31 01:30",
        "2024-03-31 03:00": "2024-03-31 01:00",
        "2024-10-27 01:59": "2024-10-26 23:59",
        "2024-10-27 02:00": "2024-10-27 01:00",
        "2024-10-27 02:59": "2024-10-27 01:59",
    }
    expected = {
        parse_utc(local_time): parse_utc(utc_time)
        for local_time, utc_time in local_to_utc.items()
    }
    assert_maps(
        spark,
        "timestamp",
        lambda local_time: times.reinterpret_in_timezone(local_time, "Europe/Warsaw"),
        expected,
    )


def test_time_functions_use_utc_and_support_pre_epoch_timestamps(spark):
    pre_epoch = parse_utc("1969-12-31 23:59:59.9999")
    in_dst_gap = parse_utc("2024-03-10 02:30")
    assert_maps(
        spark,
        "timestamp",
        times.utc_date,
        {pre_epoch: date(1969, 12, 31), in_dst_gap: date(2024, 3, 10)},
    )
    assert_maps(
        spark,
        "timestamp",
        lambda x: times.floor_timestamp(x, times.HOUR),
        {pre_epoch: parse_utc("1969-12-31 23:00")},
    )
    formatted = {pre_epoch: "31.12 23:59:59.999", in_dst_gap: "10.03 02:30:00.000"}
    assert_maps(
        spark,
        "timestamp",
        lambda x: times.format_utc(x, "dd.MM HH:mm:ss.SSS"),
        formatted,
    )


def test_extract_leading_fields_anchors_at_start_and_preserves_remainder(spark):
    expected = {
        "a=1 b=2$1\n": ["a", "1", " b=2$1\n"],
        "a=": ["a", "", ""],
        " a=1\n\n": ["", "", ""],
        "": ["", "", ""],
    }
    assert_maps(
        spark,
        "string",
        lambda line: text.extract_leading_fields(line, r"(\w+)=(\d*)"),
        expected,
    )


def test_small_integer_parses_up_to_nine_digits(spark):
    expected = {"+007": 7, "-999999999": -999_999_999} | dict.fromkeys(
        ["1234567890", "1.0", "", " 1", "1\u0085"]
    )
    assert_maps(spark, "string", text.small_integer, expected)


# Synthetic inputs that are intentionally not valid JSON objects.
INVALID_JSON_OBJECTS = [
    *(
        "",
        "null",
        "5",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"b":NaN}',
        '{"b":01}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1}]} {}',
        '{"a":1},{"seal":0}]}',
    ),
    *('{"b":"\t"}', '{"b":"\\x"}', '{"a":"\\x"}', '{"b":[1,]}', '{"a":1} // note'),
]


@pytest.mark.parametrize(
    "parse",
    [lambda x: strict_json.parse_object(x, "a variant"), strict_json.parse_any_object],
)
def test_accepts_only_a_single_complete_json_object(spark, parse):
    valid_objects = [
        "{}",
        ' {"a" : null}\t',
        '{"\\u0061":[{"b":"]}"}]}',
        '{"seal":"x","damage":1,"parts":2}',
    ]
    expected = dict.fromkeys(valid_objects, True) | dict.fromkeys(
        INVALID_JSON_OBJECTS, False
    )
    assert_maps(spark, "string", lambda x: parse(x).isNotNull(), expected)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "string",
            ['"1"', '""', '"\\u00e9\\n\\/\U0001f331"', "null"],
            ["1", "-1.5E-3", "1e999", "true", "{}", "[]"],
        ),
        (
            "int",
            ["-1", "2147483647", "null"],
            ["2147483648", "1.0", "1e2", '"1"', '""'],
        ),
        ("double", ["1", "1.5", "1e2", "null"], ['"1.5"', '"NaN"', "false"]),
    ],
)
def test_json_values_must_match_declared_type(spark, data_type, good, bad):
    templates_by_schema = {
        f"a {data_type}": ['{"a":%s}', '{"\\u0061" :\t%s, "other": {"a": 1}}'],
        f"list array<struct<a: {data_type}>>": ['{"list":[null,{},{"a":%s}]}'],
    }
    for schema, templates in templates_by_schema.items():
        expected = {
            template % value: value in good
            for template in templates
            for value in good + bad
        }
        assert_maps(
            spark,
            "string",
            lambda x, schema=schema: strict_json.parse_object(x, schema).isNotNull(),
            expected,
        )


def test_format_labelled_field_selects_by_position_or_name(spark):
    df = create_dataframe(spark, [(1, "Ola"), (2, None)], "id int, `full.name` string")
    labels_df = df.select(
        format_labelled_field(df, 1, "Name").alias("a"),
        format_labelled_field(df, "full.name", "Name").alias("b"),
    )
    assert to_sorted_tuples(labels_df) == [
        ("Name: Ola", "Name: Ola"),
        ("Name: null", "Name: null"),
    ]

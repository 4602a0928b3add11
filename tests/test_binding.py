"""Tests for validating DataFrames and JSON lines and conforming them to a target schema."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import DataType

from shoptrail.operators.binding import (
    conform_to_schema,
    report_schema_compatibility,
    is_lossless_cast,
)
from shoptrail.operators.lookup import create_dataframe
from shoptrail.sources.bad_lines import DROP, FAIL, BadLinePolicy
from shoptrail.sources.json_records import bind_variant_fields, with_variant_fields
from shoptrail.sources.order_events import bind_order_json
from tests.helpers import create_lines_df, collect_dicts, to_sorted_tuples, parse_utc


def test_resolves_fields_case_sensitively_at_any_depth(spark):
    source_schema = "items array<struct<price: int, Quantity: int, quantity: int>>, Age string, age int"
    df = create_dataframe(
        spark, [([(3, 9, 2), None], "other", 30), (None, None, None)], source_schema
    )
    target_schema = "age bigint, name string, items array<struct<quantity: string, price: double, id: string>>"
    assert collect_dicts(
        conform_to_schema(df, target_schema, optional=["name", "items"])
    ) == [
        {
            "age": 30,
            "name": None,
            "items": [{"quantity": "2", "price": 3.0, "id": None}, None],
        },
        {"age": None, "name": None, "items": None},
    ]


def test_reports_missing_fields_and_narrowing_casts_before_reading_rows(spark):
    unreadable_df = spark.range(1).select(
        raise_error("id").cast("array<struct<price: double>>").alias("items")
    )
    with pytest.raises(
        ValueError,
        match=r"orderID is missing; items\[\].price would narrow double to int",
    ):
        conform_to_schema(
            unreadable_df, "orderID string, items array<struct<price: int>>"
        )


def test_allow_narrowing_permits_lossy_casts_and_uses_utc(spark):
    source_schema = "price double, day timestamp, written timestamp, start date"
    df = create_dataframe(
        spark,
        [(2.9, *[parse_utc("2024-03-01 01:00")] * 2, date(2024, 3, 1))],
        source_schema,
    )
    conformed_df = conform_to_schema(
        df, "price int, day date, written string, start timestamp", allow_narrowing=True
    )
    assert to_sorted_tuples(conformed_df) == [
        (2, date(2024, 3, 1), "2024-03-01T01:00:00.000000Z", parse_utc("2024-03-01"))
    ]


@pytest.mark.parametrize(
    ("found", "wide_enough", "too_narrow"),
    [
        ("smallint", "float", "tinyint"),
        ("int", "double", "float"),
        ("int", "decimal(12, 2)", "decimal(9)"),
        ("bigint", "string", "double"),
        ("float", "double", "decimal(38, 10)"),
        ("decimal(9)", "int", "smallint"),
        ("decimal(5, 2)", "decimal(6, 3)", "double"),
        ("date", "timestamp", "int"),
    ],
)
def test_identifies_lossless_casts(spark, found, wide_enough, too_narrow):
    found, wide_enough, too_narrow = map(
        DataType.fromDDL, (found, wide_enough, too_narrow)
    )
    assert (
        is_lossless_cast(wide_enough, found)
        and not is_lossless_cast(too_narrow, found)
        and not is_lossless_cast(found, wide_enough)
    )


def test_compatibility_report_counts_lossy_conversions_at_any_depth(spark):
    source_schema = "at timestamp, flat int, box struct<grid: array<array<struct<price: double, code: string>>>>"
    prices = [2.0, -0.0, -(2.0**31), 2.0**31, 2.5, float("nan"), float("inf"), None]
    grid = [[(price, "7") for price in prices], None, [None, (1.0, "07")]]
    rows = [
        (parse_utc("2024-03-01"), 1, (grid,)),
        (parse_utc("1969-12-31 23:00"), None, None),
        (None, 3, ([],)),
    ]
    target_schema = "at date, flat struct<a: int>, box struct<grid: array<array<struct<code: int, price: int, sku: int>>>>"
    expected = [
        ("at", "narrowing", 2, 1),
        ("box.grid[][].code", "narrowing", 9, 1),
        ("box.grid[][].price", "narrowing", 8, 4),
        ("box.grid[][].sku", "missing", 0, 0),
        ("flat.a", "missing", 0, 0),
    ]
    df = create_dataframe(spark, rows, source_schema)
    assert to_sorted_tuples(report_schema_compatibility(df, target_schema)) == expected
    assert to_sorted_tuples(
        report_schema_compatibility(df.limit(0), target_schema)
    ) == [(*row[:2], 0, 0) for row in expected]


def make_order_lines_df(spark, *items):
    base_event = {
        "id": "e",
        "orderId": "o",
        "eventName": "OrderCreated",
        "status": "CREATED",
    }
    return create_lines_df(
        spark, [json.dumps({**base_event, "items": [item]}) for item in items]
    )


def test_json_type_mismatches_follow_bad_line_policy(spark, tmp_path):
    lines_df = make_order_lines_df(
        spark,
        {"giftWrap": True, "price": 3},
        {"giftWrap": "red"},
        {"giftWrap": None, "price": 2.9},
    )
    target_schema = "items array<struct<giftWrap: boolean, price: double>>"
    expected = [
        ([{"giftWrap": None, "price": 2.9}],),
        ([{"giftWrap": True, "price": 3.0}],),
    ]
    assert (
        to_sorted_tuples(bind_order_json(lines_df, target_schema, bad_lines=DROP))
        == expected
    )
    assert (
        to_sorted_tuples(
            bind_order_json(
                lines_df, target_schema, bad_lines=BadLinePolicy("keep", tmp_path)
            )
        )
        == expected
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)).select("line_id", "reason")
    ) == [(2, "bad_value")]
    with pytest.raises(PySparkException, match="red"):
        bind_order_json(lines_df, target_schema, bad_lines=FAIL).collect()


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("items array<struct<price: int>>", "price would narrow"),
        ("orderID string", "missing"),
    ],
)
def test_rejects_json_incompatible_with_target_schema(spark, record, complaint):
    with pytest.raises(ValueError, match=complaint):
        bind_order_json(
            make_order_lines_df(spark, {"price": 3}, {"price": 2.9}), record
        )
    assert bind_order_json(make_order_lines_df(spark), record).isEmpty()


def test_infers_types_from_all_lines_for_declared_paths_only(spark):
    lines = [f'{{"extra {i}": 1}}' for i in range(5000)]
    lines += [
        '{"a": 3000000000, "VOID": null}',
        '{"b c": {"OBJECT": [true]}, "m": 1}',
        '{"m": "x"}',
        '{"cut": 1',
    ]
    target_schema = (
        "a bigint, VOID date, `b c` struct<OBJECT: array<boolean>>, m string"
    )
    conformed_df = bind_variant_fields(
        with_variant_fields(create_lines_df(spark, lines), target_schema), target_schema
    )
    assert (
        "extra" not in conformed_df._jdf.queryExecution().toString()
        and conformed_df.count() == 5003
    )
    expected = [
        (3_000_000_000, None, None, None),
        (None, None, {"OBJECT": [True]}, "1"),
        (None, None, None, "x"),
    ]
    assert to_sorted_tuples(conformed_df.dropna(how="all")) == to_sorted_tuples(
        expected
    )


def test_missing_optional_field_in_array_is_null(spark):
    conformed_df = bind_order_json(
        make_order_lines_df(spark, {"price": 3}),
        "items array<struct<sku: string>>",
        optional=["items"],
    )
    assert to_sorted_tuples(conformed_df) == [([{"sku": None}],)]

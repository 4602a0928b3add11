"""Tests for parsers and readers. All input lines are synthetic, and some are intentionally malformed."""

import gzip
import json
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from shoptrail import jobs
from shoptrail.queries.event_logs import infer_order_json_schema
from shoptrail.sources.app_log import classify_app_log, parse_app_log
from shoptrail.sources.bad_lines import FAIL, BadLinePolicy
from shoptrail.sources.json_schema import infer_field_types
from shoptrail.sources.libsvm import classify_examples, parse_examples
from shoptrail.sources.lines import read_lines
from shoptrail.sources.order_events import classify_order_log, parse_order_log
from shoptrail.sources.people import parse_string_columns
from tests.helpers import (
    create_lines_df,
    collect_dicts,
    run_sql,
    to_sorted_tuples,
    parse_utc,
)

LOG_PREFIX = "2024-03-01 09:00:00.250  INFO 77 --- [thread-4]"
EVENT = {"id": "e1", "orderId": "o1", "eventName": "OrderCreated", "status": "CREATED"}

VALID_LINES = {
    "order_log": f"{LOG_PREFIX} OrderCreated:{json.dumps(EVENT)}",
    "order_json": json.dumps(EVENT),
    "app_log": f"{LOG_PREFIX} shop.Cart : ready",
    "visit_log": "01.03.2024 09:00:00 c1 p1",
    "purchase_log": "01.03.2024 09:00:00 c1 p1 x",
    "libsvm": "1 2:0.5",
    "employees_json": '{"salary": 1}',
    "people_txt": "Ola, 30",
    "people_csv": "Ola;30",
    "people_json": '{"age": 30}',
}


def assert_reasons(spark, classify, expected: dict):
    assert (
        dict(
            to_sorted_tuples(
                classify(create_lines_df(spark, expected)).select("line", "reason")
            )
        )
        == expected
    )


@pytest.mark.parametrize("text_format", jobs.PARSERS)
def test_bad_line_policy_drops_quarantines_or_fails(spark, tmp_path, text_format):
    path = tmp_path / "input.txt"
    path.write_text(f"{VALID_LINES[text_format]}\nnonsense\n")
    assert jobs.ingest(spark, path, text_format).count() == 1

    assert (
        jobs.ingest(
            spark, path, text_format, BadLinePolicy("keep", tmp_path / "bad")
        ).count()
        == 1
    )
    (quarantined,) = collect_dicts(spark.read.parquet(str(tmp_path / "bad")))
    assert (
        quarantined["line"] == "nonsense"
        and quarantined["reason"]
        and quarantined["log_file"].endswith("input.txt")
    )

    with pytest.raises(PySparkException, match="malformed line .*nonsense"):
        jobs.ingest(spark, path, text_format, FAIL).count()


def test_fail_policy_accepts_valid_input(spark):
    assert (
        parse_order_log(
            create_lines_df(spark, [VALID_LINES["order_log"]]), FAIL
        ).count()
        == 1
    )


@pytest.mark.parametrize("arguments", [("ignore",), ("keep",), ("drop", "somewhere")])
def test_bad_line_policy_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        BadLinePolicy(*arguments)


def test_line_ids_preserve_line_order_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    numbers = [str(number) for number in range(2000)]
    (tmp_path / "long.log").write_text("\n".join(numbers))
    (tmp_path / "packed.log.gz").write_bytes(gzip.compress(b"x\r\n\r\ny"))
    lines_by_file = defaultdict(list)
    for row in collect_dicts(read_lines(spark, tmp_path.as_uri()).orderBy("line_id")):
        lines_by_file[row["log_file"].rpartition("/")[2]].append(row["line"])
    assert lines_by_file == {"long.log": numbers, "packed.log.gz": ["x", "", "y"]}


def test_order_log_reports_first_matching_rejection_reason(spark):
    def make_line(**overrides):
        return f"{LOG_PREFIX} OrderCreated:{json.dumps(EVENT | overrides)}"

    expected = {
        make_line(extra=[{"id": 1}], customerId=None, items=[None, {}]): None,
        make_line().replace("{", '{"note":1,"note":2,'): None,
        "": "no_envelope",
        make_line().replace("03-01", "02-30"): "no_envelope",
        f"{LOG_PREFIX} ordercreated:{{": "unknown_name",
        f"{LOG_PREFIX} OrderCreated:": "bad_json",
        make_line(id=None) + "}": "bad_json",
        make_line(status=None, items=3): "missing_field",
        make_line(status=1): "bad_value",
        make_line(items={}): "bad_value",
        make_line(items=""): "bad_value",
        make_line(items=[{"quantity": 2**31}]): "bad_value",
        make_line(shippedDate=1709283600000): "bad_value",
        make_line(completedDate="2024-03-01T09:00:00.000+01:00"): "bad_value",
    }
    assert_reasons(spark, classify_order_log, expected)


def test_order_log_takes_stage_from_envelope_and_event_name_from_payload(spark):
    dates = {
        "createdDate": "2024-03-01T00:00:00.000Z",
        "shippedDate": "2024-03-05T10:15:00.001Z",
    }
    payload = json.dumps(EVENT | dates | {"customerId": "] OrderCreated:", "items": []})
    (event,) = collect_dicts(
        parse_order_log(
            create_lines_df(spark, [f"{LOG_PREFIX} OrderShipped:{payload}"])
        )
    )
    assert (event["event_name"], event["shipped_date"]) == (
        "OrderCreated",
        parse_utc("2024-03-05 10:15:00.001"),
    )
    assert event["created_date"] is event["customer_id"] is event["order_items"] is None


def test_app_log_format_validation(spark):
    expected = {
        f"{LOG_PREFIX} a-1.B$_:": None,
        f"{LOG_PREFIX} {'a.' * 20_000}B: a very deep package": None,
        f"{LOG_PREFIX} Undotted : x] a.B: y": "bad_layout",
        f"{LOG_PREFIX} a.[b].C : x": "bad_layout",
        f"x{LOG_PREFIX} a.B : x": "bad_layout",
        f"{LOG_PREFIX} a.B : x".replace("09:00", "25:00"): "bad_time",
    }
    assert_reasons(spark, classify_app_log, expected)


def test_app_log_accepts_custom_logger_pattern(spark):
    entries = parse_app_log(
        create_lines_df(spark, [f"{LOG_PREFIX} a.[b].[/] :  up "]),
        logger_pattern=r"(\S+) *: ?",
    )
    assert to_sorted_tuples(entries.select("logger", "message")) == [
        ("a.[b].[/]", " up ")
    ]


def test_libsvm_format_validation(spark):
    expected = {
        " +1  1:.5 000002:-1E3 ": None,
        "-0": None,
        "1 1234567:1": "bad_layout",
        "1 1:1d": "bad_layout",
        "-1 1:1": "bad_label",
        "1 0:1": "bad_index",
        "1 3:1 2:1": "bad_index",
        "1 1:-1e999": "bad_value",
    }
    assert_reasons(spark, classify_examples, expected)


def test_libsvm_parses_long_vector_without_truncation(spark):
    line = "1 " + " ".join(f"{index}:1" for index in range(1, 50_001))
    (example,) = collect_dicts(parse_examples(create_lines_df(spark, [line])))
    assert example["indices"] == list(range(1, 50_001))


def test_string_columns_are_named_at_runtime(spark):
    parsed_df = parse_string_columns(
        create_lines_df(spark, [" a |\tb | c|d", ""]),
        ["x", "y z", "w.v"],
        separator="|",
    )
    assert collect_dicts(parsed_df) == [
        {"x": " a ", "y z": "b", "w.v": "c"},
        {"x": "", "y z": None, "w.v": None},
    ]


def test_infers_field_types_for_mixed_empty_and_null_values(spark):
    lines = [
        '{"n": 1, "N": 1, "x": 1, "mixed": {"below": {"deep": 1}}, "empty": [], "none": null, "grid": [[{"v": 1}]]}',
        '{"n": 123456789012345678901234567890, "x": 1.0, "mixed": [1], "grid": [[{"v": 1e2}], null]}',
        '{"twice": true, "twice": false}',
        '{"trailing": 1} x',
        '[{"listed": 1}]',
    ]
    assert dict(to_sorted_tuples(infer_field_types(create_lines_df(spark, lines)))) == {
        **{
            "n": "bigint",
            "N": "bigint",
            "x": "double",
            "mixed": "string",
            "none": "string",
            "twice": "boolean",
        },
        **{
            "empty": "array",
            "empty[]": "string",
            "grid": "array",
            "grid[]": "array",
            "grid[][]": "struct",
        },
        "grid[][].v": "double",
    }


def test_inferred_schema_matches_python_reference(spark, any_dir):
    def infer_types(path, values):
        values = [value for value in values if value is not None]
        value_types = {type(value) for value in values}
        if value_types == {dict}:
            yield path, "struct"
            for key in set().union(*values):
                yield from infer_types(
                    f"{path}.{key}".lstrip("."), [value.get(key) for value in values]
                )
        elif value_types == {list}:
            yield path, "array"
            yield from infer_types(
                f"{path}[]", [element for value in values for element in value]
            )
        else:
            spark_types = {
                (bool,): "boolean",
                (int,): "bigint",
                (float,): "double",
                (float, int): "double",
            }
            yield path, spark_types.get(tuple(sorted(value_types, key=str)), "string")

    valid_lines = run_sql(
        any_dir,
        "SELECT line FROM order_json WHERE json_valid(line) AND ltrim(line) LIKE '{%'",
    )
    expected = dict(
        infer_types("", [json.loads(line) for line in valid_lines["line"].to_pylist()])
    )
    assert (
        dict(to_sorted_tuples(infer_order_json_schema(spark, any_dir))) | {"": "struct"}
        == expected
    )

"""Fuzz tests comparing the Spark parsers with pure Python reference parsers on randomly corrupted synthetic lines."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest

from shoptrail.order_model import JSON_FIELDS, REQUIRED_COLUMNS
from shoptrail.sources.app_log import parse_app_log
from shoptrail.sources.clickstream import parse_purchases
from shoptrail.sources.libsvm import parse_examples
from shoptrail.sources.order_events import parse_order_json
from shoptrail.sources.people import parse_employees
from tests.helpers import create_lines_df, collect_dicts

NOISE_FRAGMENTS = [
    *'{}[]",:\\ .-+0123456789eE\t/u_',
    *"é\u0663\u0085\u2028\ufeff\x00",
    "null",
    "true",
    "{}",
    "[]",
]
_TOKEN_PATTERN = re.compile(r'"[^"]*"|[\w.]+')


def corrupt_line(rng: random.Random, line: str) -> str:
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.randrange(len(line) + 1)
        token = _TOKEN_PATTERN.search(line, start)
        start, end = (
            token.span()
            if token and rng.random() < 0.3
            else (start, start + rng.choice([0, 1, 1]))
        )
        line = line[:start] + rng.choice(["", *NOISE_FRAGMENTS]) + line[end:]
    return line


def require(condition) -> None:
    if not condition:
        raise ValueError("not well-formed")


def parse_timestamp(text: str, timestamp_format: str, digit_mask: str) -> datetime:
    require(re.sub("[0-9]", "9", text) == digit_mask)
    return datetime.strptime(text, timestamp_format).replace(tzinfo=UTC)


def require_type(value, *allowed_types):
    require(value is None or type(value) in allowed_types)
    return value


def parse_json_object(line: str) -> dict:
    value = json.loads(line, parse_constant=lambda _: require(False))
    require(isinstance(value, dict))
    return value


def parse_item(item):
    if require_type(item, dict) is None:
        return None
    field_types = {
        "id": [str],
        "description": [str],
        "quantity": [int],
        "price": [int, float],
        "category": [str],
    }
    return {
        name: require_type(item.get(name), *allowed_types)
        for name, allowed_types in field_types.items()
    }


def read_event(line: str) -> dict:
    payload, event = parse_json_object(line), {}
    for column, field in JSON_FIELDS.items():
        value = require_type(payload.get(field), list if field == "items" else str)
        require(value is not None or column not in REQUIRED_COLUMNS)
        if value is not None and field == "items":
            value = [parse_item(item) for item in value]
        elif value is not None and field.endswith("Date"):
            value = parse_timestamp(
                value, "%Y-%m-%dT%H:%M:%S.%fZ", "9999-99-99T99:99:99.999Z"
            )
        event[column] = value
    return event


def read_employee(line: str) -> dict:
    fields = parse_json_object(line)
    require(abs(require_type(fields.get("salary"), int) or 0) < 10**9)
    return {
        "name": require_type(fields.get("name"), str),
        "salary": fields.get("salary"),
    }


def read_log_entry(line: str) -> dict:
    level, pid, separator, rest = line[23:].lstrip(" ").split(" ", 3)
    thread, after_thread = rest.split("]", 1)
    padded_logger, message = after_thread.split(":", 1)
    *packages, class_name = padded_logger[1:].rstrip(" ").split(".")
    require(
        line[23] == " "
        and pid
        and separator == "---"
        and thread[:1] == "["
        and padded_logger[:1] == " "
    )
    require(
        packages and all(re.fullmatch("[A-Za-z0-9-]+", package) for package in packages)
    )
    require(re.fullmatch("[A-Za-z0-9$_]+", class_name))
    return {
        "logged_at": parse_timestamp(
            line[:23], "%Y-%m-%d %H:%M:%S.%f", "9999-99-99 99:99:99.999"
        ),
        "log_level": level,
        "pid": pid,
        "thread": thread[1:],
        "logger": ".".join([*packages, class_name]),
        "message": message.removeprefix(" "),
    }


def read_purchase(line: str) -> dict:
    date_str, time_str, client_id, product_id, process_id = line.split(" ")[:5]
    require(client_id and product_id and process_id)
    timestamp = parse_timestamp(
        f"{date_str} {time_str}", "%d.%m.%Y %H:%M:%S", "99.99.9999 99:99:99"
    )
    return {
        "kind": "purchase",
        "happened_at": timestamp,
        "client_id": client_id,
        "product_id": product_id,
        "process_id": process_id,
    }


def read_example(line: str) -> dict:
    def parse_number(text):
        require(set(text) <= set("0123456789+-.eE") and math.isfinite(float(text)))
        return float(text)

    label, *pairs = filter(None, line.split(" "))
    indices, values = [0], []
    for index, value in (pair.split(":") for pair in pairs):
        require(re.fullmatch("[0-9]{1,6}", index) and int(index) > indices[-1])
        indices.append(int(index))
        values.append(parse_number(value))
    require(parse_number(label) in (0, 1))
    return {"label": parse_number(label), "indices": indices[1:], "values": values}


EVENT_LINE = (
    '{"id":"1","orderId":"o\\u00e9","eventName":"N","status":"S","customerId":"c","x":[1,{"y":"z"}],'
    '"items":[{"id":"i","quantity":2,"price":1.5},null],"createdDate":"2024-02-29T23:59:59.001Z"}'
)


@pytest.mark.parametrize(
    ("parse", "read", "line"),
    [
        (parse_order_json, read_event, EVENT_LINE),
        (
            parse_employees,
            read_employee,
            '{"name": "Ola", "salary": 123456789, "desk": {"floor": "2"}}',
        ),
        (
            parse_app_log,
            read_log_entry,
            "2024-02-29 23:59:59.001  WARN 5 --- [a b] x-1.y.Z$  : m] a.B: n ",
        ),
        (parse_purchases, read_purchase, "29.02.2024 23:59:59 c1 p2 x"),
        (parse_examples, read_example, "1.0 1:0.5 20:-2e3  12345:7"),
    ],
    ids=["order event", "employee", "log entry", "purchase", "example"],
)
def test_parser_matches_reference_on_corrupted_lines(spark, parse, read, line):
    rng = random.Random(9)
    lines = sorted({corrupt_line(rng, line) for _ in range(10_000)})
    actual = {
        lines[row.pop("line_id") - 1]: row
        for row in collect_dicts(parse(create_lines_df(spark, lines)))
    }
    assert 0.05 < len(actual) / len(lines) < 0.95
    for text in lines:
        try:
            expected = read(text)
        except ValueError:
            expected = None
        assert actual.get(text) == expected, repr(text)

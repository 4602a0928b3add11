"""A small edge-case dataset with ties, boundary values, duplicates, skewed keys and malformed records.

All data is synthetic, and the malformed lines are intentional.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.order_model import JSON_FIELDS, STAGES
from shoptrail.sources.tables import SCHEMAS
from tests.helpers import parse_utc

ALL_SCHEMAS = SCHEMAS | {"orders": "o_orderkey bigint", "events": "event_id bigint"}
# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = ["", " ", "a", "A", "a ", "é", "\uff5e", "\U0001f331"]


def write_table(data_dir: Path, name: str, rows: list, files: int = 3) -> None:
    """Write rows (tuples or dicts) to a directory of Parquet files."""
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for file_index in range(files):
        table = pa.table(
            pa.array(rows[file_index::files], type=pa.struct(schema)).flatten(),
            schema=schema,
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def write_empty_tables(data_dir: Path) -> str:
    for name in ALL_SCHEMAS:
        write_table(data_dir, name, [], files=1)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    for name, rows in generate_edge_case_tables(seed).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    payloads = [_random_payload(rng, event) for event in _random_events(rng)]
    stores = [
        None,
        {"name": None},
        *({"name": name} for name in EDGE_CASE_TEXTS),
        *[{"name": "chain"}] * 5,
    ]
    person = {
        "first_name": "Ola",
        "last_name": None,
        "email": "ola@shop.example",
        "salary": 2**31 - 1,
    }
    tables = {
        "order_events": _random_events(rng),
        "order_json": _assign_line_ids(rng, payloads),
        "order_log": _assign_line_ids(
            rng, [_random_envelope(rng, payload) for payload in payloads]
        ),
        "app_log": _assign_line_ids(
            rng,
            [
                (choice(["a.log", "a.log", "b.log"]), _random_app_log_line(rng))
                for _ in range(600)
            ],
        ),
        "visit_log": _assign_line_ids(
            rng, [_random_click_line(rng, "") for _ in range(500)]
        ),
        "purchase_log": _assign_line_ids(
            rng, [_random_click_line(rng, " process-1") for _ in range(150)]
        ),
        "libsvm_lines": _assign_line_ids(
            rng, [_random_libsvm_line(rng) for _ in range(200)]
        ),
        "person_lines": _assign_line_ids(
            rng, [_random_person_line(rng) for _ in range(400)]
        ),
        "departments": [
            (
                choice(["a", "b", "A"]),
                choice([None, ("1", None, None), ("2", "Sales", ("Gdynia", None))]),
                choice([None, [], [None], [person, None, person, {"email": None}]]),
            )
            for _ in range(30)
        ],
        "store_addresses": [
            (choice(stores[:3] + stores[4:]), choice([None, *EDGE_CASE_TEXTS]))
            for _ in range(60)
        ],
        "store_ratings": [
            (choice(stores[:4] + stores[5:]), choice([None, 1.0, 4.5]))
            for _ in range(30)
        ],
        "airline_rates": [
            (choice([None, *EDGE_CASE_TEXTS]), choice([None, -1, 9, 2**31 - 1]))
            for _ in range(80)
        ]
        + [("unrated", None)],
        "documents": list(
            enumerate(
                [
                    None,
                    *(
                        "".join(rng.choices("ab  .,^-\t\r\n\u00a0é", k=length))
                        for length in range(60)
                    ),
                ]
            )
        ),
        "orders": [(order_key,) for order_key in range(20)],
        "events": [(1,)] * 20,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def order_id(order_number: int) -> str:
    return f"{order_number:08x}-aaaa-4bbb-8ccc-00000000000d"


def _assign_line_ids(rng: random.Random, lines: list) -> list[tuple]:
    """Assign increasing line IDs with gaps of varying size, duplicating some lines."""
    rows, line_id = [], -5
    for line in lines:
        for _ in range(rng.choice([1] * 15 + [2])):
            line_id += rng.choice([1] * 20 + [2, 2**16, 2**41])
            rows.append(
                (line_id, *line) if isinstance(line, tuple) else (line_id, line)
            )
    return rows


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_items(rng: random.Random) -> list | None:
    def make_item() -> dict:
        return {
            "id": "item",
            "description": _maybe_edge_case(
                rng,
                "plain",
                None,
                'two\nlines "quoted" ] OrderShipped:{ \u2028 \U0001f331',
            ),
            "quantity": _maybe_edge_case(rng, rng.randint(1, 5), None, 0, -1),
            "price": _maybe_edge_case(
                rng, rng.randint(1, 400) / 4, None, float("nan"), float("inf")
            ),
            "category": rng.choice(["LAPTOPS", "LAPTOPS", "laptops", "SOFTWARE", None]),
        }

    return _maybe_edge_case(
        rng,
        [_maybe_edge_case(rng, make_item(), None) for _ in range(rng.randint(0, 3))],
        None,
    )


def _random_events(rng: random.Random) -> list[dict]:
    stage_offsets = [
        timedelta(hours=hours) for hours in (-24, -23, 0, 1, 23, 24, 72, 240, 600)
    ]
    jitter = [timedelta(microseconds=micros) for micros in (0, 0, 0, -1000, -1, 1)]
    events = []
    for order_number in [*range(1, 60), *[0] * 25]:
        timestamp = parse_utc(
            rng.choice(
                [
                    "2024-01-31 23:59:59.999",
                    "2024-02-01",
                    "2024-03-30 02:30",
                    "2023-10-28 02:30",
                ]
            )
        )
        for stage in STAGES[: rng.choice([1, 3, 4, 5, 5, 5])]:
            event = {
                "event_id": f"event-{_maybe_edge_case(rng, len(events), 0)}",
                "event_name": _maybe_edge_case(
                    rng, stage.event_name, stage.event_name.lower(), "OrderHeld"
                ),
                "status": _maybe_edge_case(rng, stage.status, stage.name, "CREATED"),
                "order_id": order_id(order_number),
                _maybe_edge_case(rng, stage, *STAGES).date_column: timestamp
                - timedelta(days=1),
                stage.date_column: _maybe_edge_case(rng, timestamp, None),
                "logged_at": timestamp
                + timedelta(days=rng.choice([0, 0, 0, 9]), seconds=len(events)),
            }
            if _maybe_edge_case(rng, stage is STAGES[0], True):
                event |= {
                    "customer_id": rng.choice([None, *EDGE_CASE_TEXTS, *"stuvwxyz"]),
                    "order_items": _random_items(rng),
                }
            events += [event] * _maybe_edge_case(rng, 1, 0, 2)
            timestamp += rng.choice(stage_offsets) + rng.choice(jitter)
    return events


def _random_payload(rng: random.Random, event: dict) -> str:
    fields = {
        field: event[column] for column, field in JSON_FIELDS.items() if column in event
    }
    edge_case_overrides = [
        {"id": None},
        {"orderId": 7},
        {"customerId": {}},
        {"items": "none"},
        {"items": [3]},
        {"items": [{"quantity": "2"}]},
        {"items": [{"quantity": 1.5}]},
        {"items": [{"price": 3, "giftWrap": True}]},
        {"shippedDate": "2024-02-30T00:00:00.000Z"},
        {"shippedDate": "2024-02-03T00:00:00Z"},
        {"ID": 1, "trace": {"tags": [[], [1, 2.5]]}},
    ]
    fields |= _maybe_edge_case(rng, {}, *edge_case_overrides)
    text = json.dumps(
        fields,
        default=lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z",
        ensure_ascii=False,
    )
    text = text.replace("NaN", "1e2").replace("Infinity", '"Infinity"')
    return _maybe_edge_case(
        rng,
        text,
        "",
        text[:-1],
        f" {text}\t",
        f"{text} x",
        text + text,
        f"[{text}]",
        "null",
    )


def _random_envelope(rng: random.Random, payload: str) -> str:
    event_name = next(
        (stage.event_name for stage in STAGES if f'"{stage.event_name}"' in payload),
        "OrderCreated",
    )
    timestamp = _maybe_edge_case(
        rng,
        "2024-03-10 02:30:00.001",
        "2023-02-29 00:00:00.000",
        " 2024-03-10 02:30:00.001",
    )
    return f"{timestamp}  INFO 7 --- [{rng.choice(['', ' a [b'])}] {_maybe_edge_case(rng, event_name, 'Ping', 'OrderShipped')}:{payload}"


def _random_app_log_line(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(
            [
                "",
                "\tat shop.Cart.add(Cart.java:1)",
                "Caused by: a.B: c",
                "Caused by: ",
                "x.Failure: no",
            ]
        )
    timestamp = parse_utc("2024-03-09 23:30") + timedelta(
        seconds=rng.randrange(120) * 30, milliseconds=rng.choice([0, 0, 1])
    )
    timestamp_str = _maybe_edge_case(
        rng, f"{timestamp:%Y-%m-%d %H:%M:%S.%f}"[:-3], "2024-13-01 00:00:00.000"
    )
    level = rng.choice(["ERROR", "ERROR", " WARN", " INFO", "DEBUG", "error"])
    logger = _maybe_edge_case(
        rng, rng.choice(["a.B", "a.B", "a-1.b.C$_d"]), "Plain", "a..B", "a.[B]", "a_b.C"
    )
    order_uuid = order_id(rng.randrange(70))
    message = rng.choice(
        [
            "",
            " ",
            "  two 007 ",
            " x] a.B: \u2028",
            f" {order_uuid}/{order_uuid.upper()}",
            f"f{order_uuid}0",
        ]
    )
    return f"{timestamp_str} {level} 1 --- [{rng.choice(['main', ' main'])}] {logger}{rng.choice(['', '   '])}:{message}"


def _random_click_line(rng: random.Random, suffix: str) -> str:
    offset = timedelta(
        days=rng.randrange(3),
        seconds=rng.randrange(6) * 1800 + rng.choice([0, 0, 0, 1]),
    )
    client = rng.choice(["c0"] * 6 + ["C0", *(f"c{n}" for n in range(1, 12))])
    product = int(rng.expovariate(0.3))
    line = f"{parse_utc('2024-03-09 23:00') + offset:%d.%m.%Y %H:%M:%S} {client} p{product}{suffix}"
    return _maybe_edge_case(
        rng,
        line,
        "",
        line[:22],
        f"{line} extra ",
        line.replace(" c", "  c"),
        "31.04" + line[5:],
        line[1:],
    )


def _random_libsvm_line(rng: random.Random) -> str:
    label = rng.choice([0, 1])
    values = [
        "0",
        "-0.0",
        "1",
        "+1.0",
        "-2.5e0",
        "1e-1",
        f"{rng.gauss(label, 1):.3f}",
        f"{label}",
    ]
    features = [
        f"{index}:{rng.choice(values)}"
        for index in sorted(rng.sample([1, 2, 3, 5, 8], rng.randint(0, 4)))
    ]
    line = " ".join([rng.choice([f"{label}", f"{label}.0"]), *features])
    malformed_lines = [
        "",
        "# note",
        "2 1:1",
        "1 0:1",
        "1 2:1 2:1",
        "1 1:NaN",
        "1 99:",
        "1 1:1e999",
        "1\t1:1",
    ]
    return _maybe_edge_case(rng, line, f" {line}  12:0 ", *malformed_lines)


def _random_person_line(rng: random.Random) -> tuple[str, str]:
    feed = rng.choice(
        ["people_txt", "people_csv", "people_json", "employees_json", "other"]
    )
    name = rng.choice(EDGE_CASE_TEXTS)
    if feed.endswith("json"):
        age_or_salary = rng.choice(
            [None, 13, 18, -4, 999_999_999, 999_999_999, 10**9, 18.0, "18"]
        )
        fields = {
            "name": _maybe_edge_case(rng, name, None, 5),
            "age" if feed == "people_json" else "salary": age_or_salary,
        }
        text = json.dumps(
            _maybe_edge_case(
                rng,
                fields,
                {},
                {"Age": "x", **fields},
                {"desk": {"floor": [1]}, **fields},
            )
        )
        return feed, _maybe_edge_case(rng, text, "", text[:-1], f"{text},", f"[{text}]")
    age = rng.choice(
        [
            "12",
            " 13",
            "\t+019 ",
            "18",
            "20",
            "-18",
            "",
            "age",
            "18.5",
            "1234567890",
            "\u0661\u0668",
        ]
    )
    fields = [name, age, rng.choice(["", " Buyer\t"]), "more"][: rng.randint(1, 4)]
    return feed, (";" if feed == "people_csv" else ",").join(fields)

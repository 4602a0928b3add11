import json
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit

from shoptrail.operators.lookup import create_dataframe
from shoptrail.order_model import EVENT_NAMES, JSON_FIELDS
from shoptrail.queries import inputs
from shoptrail.queries.event_logs import write_event_json, write_event_log
from shoptrail.sinks.batch_table import BatchTable
from shoptrail.sinks.clickstream import export_clickstream
from shoptrail.sinks.tables import write_and_reload
from shoptrail.sources.clickstream import parse_purchases, parse_visits
from shoptrail.sources.lines import read_lines
from tests.helpers import create_lines_df, collect_dicts, to_sorted_tuples


def to_json_value(value):
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
    if isinstance(value, dict):
        return {
            key: to_json_value(item) for key, item in value.items() if item is not None
        }
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return [to_json_value(item) for item in value] if isinstance(value, list) else value


def payload_of(event: dict) -> dict:
    return to_json_value(
        {field: event[column] for column, field in JSON_FIELDS.items()}
    )


def to_canonical_json(payload: dict) -> str:
    return json.dumps(payload, sort_keys=True)


def test_event_log_round_trips_all_stage_events(spark, any_dir):
    def format_header(event):
        return (
            f"{event['logged_at']:%Y-%m-%d %H:%M:%S.%f}"[:-3]
            + f" INFO 1 --- [thread-0] {event['event_name']}:"
        )

    expected = Counter(
        (
            event["event_id"],
            event["order_id"],
            format_header(event),
            to_canonical_json(payload_of(event)),
        )
        for event in collect_dicts(inputs.events(spark, any_dir))
        if event["event_name"] in EVENT_NAMES
    )
    written_rows = to_sorted_tuples(write_event_log(spark, any_dir))
    assert (
        Counter(
            (*row[:3], to_canonical_json(json.loads(row[3]))) for row in written_rows
        )
        == expected
    )


def test_json_lines_contain_exactly_the_non_null_event_fields(spark, any_dir):
    payloads = map(payload_of, collect_dicts(inputs.events(spark, any_dir)))
    expected = Counter(
        (
            payload["id"],
            payload["orderId"],
            ",".join(sorted(payload)),
            to_canonical_json(payload),
        )
        for payload in payloads
    )
    written_rows = to_sorted_tuples(write_event_json(spark, any_dir))
    assert (
        Counter(
            (*row[:3], to_canonical_json(json.loads(row[3]))) for row in written_rows
        )
        == expected
    )


def test_event_writers_append_to_existing_output(spark, awkward_dir, tmp_path):
    initial_count = write_event_log(spark, awkward_dir, tmp_path / "log").count()
    appended_df = write_event_log(
        spark, awkward_dir, tmp_path / "log", pid=42, thread="100% main"
    )
    assert appended_df.count() == 2 * initial_count
    assert (
        appended_df.filter(col("header").contains(" INFO 42 --- [100% main] ")).count()
        == initial_count
    )
    counts = [
        write_event_json(spark, awkward_dir, tmp_path / "json").count()
        for _ in range(2)
    ]
    assert counts[1] == 2 * counts[0]


def test_export_overwrites_previous_output_even_when_reading_from_it(spark, tmp_path):
    output_dirs = [tmp_path / "visits", tmp_path / "purchases"]

    def export_and_reload(visit_lines, purchase_lines, mode="overwrite"):
        export_clickstream(
            parse_visits(visit_lines),
            parse_purchases(purchase_lines),
            *output_dirs,
            mode=mode,
        )
        return [
            to_sorted_tuples(read_lines(spark, output_dir).select("line"))
            for output_dir in output_dirs
        ]

    old_df, new_df = (
        create_lines_df(spark, [f"10.03.2024 02:30:00 {client} p1 x y "])
        for client in ("old", "new")
    )
    export_and_reload(old_df, old_df)
    expected = [[("10.03.2024 02:30:00 new p1",)], [("10.03.2024 02:30:00 new p1 x",)]]
    assert export_and_reload(new_df, new_df) == expected
    assert (
        export_and_reload(
            *(read_lines(spark, output_dir) for output_dir in output_dirs)
        )
        == expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        export_and_reload(old_df, old_df, mode="error")


def test_write_and_reload_rejects_non_empty_directory(spark, tmp_path):
    assert to_sorted_tuples(write_and_reload(spark.range(2), tmp_path)) == [(0,), (1,)]
    with pytest.raises(FileExistsError):
        write_and_reload(spark.range(2), tmp_path)


SCHEMA = "key string, n bigint"


@pytest.mark.parametrize("bucketed", [False, True])
def test_batch_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, bucketed
):
    batches = [
        ("abc", ""),
        ("b", "a"),
        ("ad", "c"),
        ("e", "dz"),
        ("c", "b"),
        ("f", "a"),
        ("b", ""),
    ]
    expected = {}
    for batch_index, (upsert_keys, delete_keys) in enumerate(batches):
        table = BatchTable(
            spark, tmp_path, SCHEMA, ["key"], fold_every=2, bucketed=bucketed
        )
        upserts_df, deletes_df = (
            create_dataframe(spark, [(key, batch_index) for key in keys], SCHEMA)
            for keys in (upsert_keys, delete_keys)
        )
        table.upsert(upserts_df, f"load_{batch_index}: 100%/day", remove=deletes_df)
        expected = {
            key: n for key, n in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, batch_index)
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
        assert to_sorted_tuples(
            table.read(matching=upserts_df.union(deletes_df).select("key"))
        ) == to_sorted_tuples(upserts_df)
    assert table.batches == [
        f"load_{batch_index}: 100%/day" for batch_index in range(7)
    ]
    assert len(table.superseded_folders()) == 4


def test_compaction_keeps_appended_duplicates_and_does_not_restore_replaced_rows(
    spark, tmp_path
):
    table = BatchTable(spark, tmp_path, SCHEMA, fold_every=2)
    old_df, new_df = (
        create_dataframe(spark, [(key, 1)], SCHEMA) for key in ("old", "new")
    )
    batches = [
        (table.append, old_df),
        (table.append, old_df),
        (table.replace, new_df),
        (table.append, new_df),
        (table.append, new_df),
    ]
    for batch_index, (write, df) in enumerate(batches):
        write(df, str(batch_index))
    assert to_sorted_tuples(table.read()) == [("new", 1)] * 3


def test_batch_table_fails_to_open_after_concurrent_writes(spark, tmp_path):
    for writer in [BatchTable(spark, tmp_path, SCHEMA) for _ in range(2)]:
        writer.append(create_dataframe(spark, [("a", 1)], SCHEMA), "first")
    with pytest.raises(RuntimeError, match="two writers"):
        BatchTable(spark, tmp_path, SCHEMA)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    def open_table():
        return BatchTable(spark, tmp_path, SCHEMA, ["key"])

    increment_df = create_dataframe(spark, [("a", 1)], SCHEMA)
    assert to_sorted_tuples(open_table().read()) == []
    open_table().accumulate(increment_df, "first")
    open_table().accumulate(increment_df, "first")
    failing_df = spark.range(8).select(
        lit("a").alias("key"), (1 / (col("id") - 7)).cast("bigint").alias("n")
    )
    with pytest.raises(PySparkException):
        open_table().accumulate(failing_df, "second")
    assert to_sorted_tuples(open_table().read()) == [("a", 1)]
    open_table().accumulate(increment_df, "second")
    assert to_sorted_tuples(open_table().read()) == [("a", 2)]

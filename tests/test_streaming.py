"""Tests for streaming jobs with small micro-batches, out-of-order data and failures at commit boundaries."""

from datetime import timedelta

import pytest

from shoptrail import storage
from shoptrail.operators.lookup import create_dataframe
from shoptrail.queries import inputs, streams
from shoptrail.queries.catalog import equivalent_sql
from shoptrail.queries.event_logs import ORDER_LOG_QUARANTINE_SQL
from shoptrail.sources.arrivals import read_text_stream
from shoptrail.streaming.app_log import ErrorShareAlerts
from shoptrail.streaming.clickstream import VisitsBeforePurchase, VisitSessions
from shoptrail.streaming.orders import (
    OrderCompletion,
    OrderLogIngest,
    OverdueShipments,
    TopCustomers,
)
from tests.awkward_data import (
    generate_edge_case_tables,
    write_empty_tables,
    write_table,
)
from tests.helpers import (
    assert_same_rows,
    create_lines_df,
    run_sql,
    to_sorted_tuples,
    parse_utc,
)

INPUT_TABLES_BY_STREAM = {
    streams.stream_order_log_ingest: ["order_log"],
    streams.stream_event_counts: ["order_events"],
    streams.stream_order_completion: ["order_events"],
    streams.stream_overdue_shipments: ["order_events"],
    streams.stream_top_customers: ["order_events"],
    streams.stream_purchase_visits: ["purchase_log", "visit_log"],
    streams.stream_visit_sessions: ["visit_log"],
    streams.stream_app_log_alerts: ["app_log"],
}


@pytest.mark.parametrize(
    "query", INPUT_TABLES_BY_STREAM, ids=lambda query: query.__name__
)
def test_stream_matches_sql_after_each_batch_and_across_restarts(
    spark, tmp_path, stop_after_commits, query
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    tables = generate_edge_case_tables(seed=2)
    write_empty_tables(data_dir)

    for batch_index in range(3):
        for table_name in INPUT_TABLES_BY_STREAM[query]:
            write_table(
                data_dir, table_name, tables[table_name][batch_index::3], files=1
            )
            if batch_index == 1:
                result = stop_after_commits(lambda: query(spark, data_dir, job_dir))
            else:
                result = query(spark, data_dir, job_dir)
            assert_same_rows(result, run_sql(data_dir, equivalent_sql(query)))

    if query is streams.stream_order_log_ingest:
        assert_same_rows(
            OrderLogIngest(spark, job_dir).quarantine.read(),
            run_sql(data_dir, ORDER_LOG_QUARANTINE_SQL),
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends a file of rows to a table, runs a job on the new data and returns its result."""

    def append_and_run(job_class, table_name, *rows):
        write_table(tmp_path / "data", table_name, list(rows), files=1)
        return to_sorted_tuples(
            job_class(spark, tmp_path / "job").catch_up(
                inputs.read_stream(spark, tmp_path / "data", table_name)
            )
        )

    return append_and_run


def timestamp_at_day(day):
    return parse_utc("2024-03-01") + timedelta(days=day)


def test_overdue_alert_fires_as_log_time_advances_then_is_updated_and_retracted(
    deliver,
):
    def send_event(order_id, logged_day, **dates):
        return deliver(
            OverdueShipments,
            "order_events",
            {"order_id": order_id, "logged_at": timestamp_at_day(logged_day), **dates},
        )

    assert send_event("slow", 10, approved_date=timestamp_at_day(0)) == []
    assert send_event("other", 11) == [
        ("slow", timestamp_at_day(0), timestamp_at_day(10), None)
    ]
    assert send_event("slow", 3, shipped_date=timestamp_at_day(12)) == [
        ("slow", timestamp_at_day(0), timestamp_at_day(10), timestamp_at_day(12))
    ]
    assert send_event("slow", 4, shipped_date=timestamp_at_day(10)) == []


def test_order_duration_is_emitted_once_known_and_updated_by_late_events(deliver):
    def send_event(**dates):
        return deliver(OrderCompletion, "order_events", {"order_id": "o", **dates})

    assert send_event(completed_date=timestamp_at_day(5)) == []
    assert send_event(created_date=timestamp_at_day(7)) == [
        ("o", timestamp_at_day(7), timestamp_at_day(5), -2)
    ]
    assert send_event(created_date=timestamp_at_day(1)) == [
        ("o", timestamp_at_day(1), timestamp_at_day(5), 4)
    ]


def test_late_info_lines_retract_error_alert(deliver):
    def make_log_rows(level, time_of_day, count):
        return [
            (0, "a.log", f"2024-03-01 {time_of_day}.000 {level} 1 --- [main] a.B : x")
        ] * count

    rows_at_threshold = make_log_rows("ERROR", "10:05:00", 3) + make_log_rows(
        "INFO", "10:09:59", 12
    )
    assert len(deliver(ErrorShareAlerts, "app_log", *rows_at_threshold)) == 2
    remaining_alerts = deliver(
        ErrorShareAlerts, "app_log", *make_log_rows("INFO", "10:10:00", 1)
    )
    assert remaining_alerts == [("a.B", parse_utc("2024-03-01 10:00"), 15, 3)]


def test_running_job_merges_sessions_bridged_by_late_visit(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_conf = spark.conf.getAll
    job = VisitSessions(spark, tmp_path / "job")
    query = job.start(read_text_stream(spark, input_dir), interval="0 seconds")

    def send_visits(filename, *visit_times):
        (tmp_path / filename).write_text(
            "".join(f"01.03.2024 {visit_time}:00 c1 p1\n" for visit_time in visit_times)
        )
        (tmp_path / filename).rename(input_dir / filename)
        # The first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return to_sorted_tuples(job.result())

    try:
        assert len(send_visits("early.log", "10:00", "11:00")) == 2
        assert send_visits("late.log", "10:30") == [
            ("c1", parse_utc("2024-03-01 10:00"), parse_utc("2024-03-01 11:00"), 3)
        ]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def make_click_lines_df(spark, *days):
    return create_lines_df(
        spark, [f"{day + 1:02d}.01.1970 12:00:00 c1 p1 x" for day in days]
    )


def test_late_click_reads_only_adjacent_day_partitions(
    spark, tmp_path, partitions_read
):
    sessions_job = VisitSessions(spark, tmp_path / "one")
    visits_job = VisitsBeforePurchase(spark, tmp_path / "other")

    def process_batch(batch_id, *days):
        sessions_job.apply(
            sessions_job.transform(make_click_lines_df(spark, *days)), batch_id
        )
        visits_job.apply(
            visits_job.transform(
                make_click_lines_df(spark, *days), make_click_lines_df(spark, *days)
            ),
            batch_id,
        )

    process_batch("month", *range(30))
    assert partitions_read(lambda: process_batch("late", 5, 29)) == {
        "sessions": {4, 5, 28, 29},
        "history": {4, 5, 6, 28, 29},
    }


def test_late_visit_on_any_day_merges_into_multi_day_session(spark, tmp_path):
    job = VisitSessions(spark, tmp_path, gap_seconds=86_400)
    for batch_id, days in enumerate([[*range(10), 11], [8], [10]]):
        job.apply(job.transform(make_click_lines_df(spark, *days)), str(batch_id))
    assert to_sorted_tuples(job.result()) == [
        ("c1", parse_utc("1970-01-01 12:00"), parse_utc("1970-01-12 12:00"), 13)
    ]


def test_order_event_reads_only_affected_buckets_and_due_date_partitions(
    spark, tmp_path, partitions_read
):
    customers_job = TopCustomers(spark, tmp_path / "one", k=1)
    shipments_job = OverdueShipments(spark, tmp_path / "other")
    schema = "customer_id string, order_id string, approved_date timestamp, shipped_date timestamp, logged_at timestamp"

    def process_batch(batch_id, order_numbers, logged_day):
        start = parse_utc("1970-01-01 12:00")
        rows = [
            (
                f"c{n}",
                f"o{n}",
                start + timedelta(days=n),
                None,
                start + timedelta(days=logged_day),
            )
            for n in order_numbers
        ]
        events = create_dataframe(spark, rows, schema)
        customers_job.apply(events, batch_id)
        shipments_job.apply(shipments_job.transform(events), batch_id)

    process_batch("many", range(25), logged_day=9)
    scanned_partitions = partitions_read(
        lambda: process_batch("one", [7], logged_day=11)
    )
    assert (
        scanned_partitions["reminders"] == {10, 11}
        and len(scanned_partitions["at_risk"]) == 1
        and len(scanned_partitions["counts"]) <= 2
    )
    assert [row[0] for row in to_sorted_tuples(shipments_job.result())] == ["o0"]


def test_text_stream_line_ids_map_back_to_source_files(
    spark, tmp_path, setting, stop_after_commits
):
    setting("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "inbox").mkdir()

    def ingest():
        job = OrderLogIngest(spark, tmp_path / "job")
        job.catch_up(read_text_stream(spark, tmp_path / "inbox"))
        return job

    for filenames in ("ba", "c"):
        for filename in filenames:
            (tmp_path / "inbox" / filename).write_text(
                "".join(f"{filename} {line_number}\n" for line_number in range(150))
            )
        job = stop_after_commits(ingest)
    file_ranges = to_sorted_tuples(job.text_files.read())
    expected = [
        (line_id, f"{path[-1]} {line_id - first_id}")
        for path, first_id, last_id in file_ranges
        for line_id in range(first_id, last_id + 1)
    ]
    assert len(expected) == 450 and to_sorted_tuples(
        job.quarantine.read().select("line_id", "line")
    ) == to_sorted_tuples(expected)


def test_text_stream_cleans_up_materialized_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "orders.log").write_text("no event\n")
    job = OrderLogIngest(spark, tmp_path / "job")
    job.catch_up(read_text_stream(spark, tmp_path / "inbox"))
    assert to_sorted_tuples(job.quarantine.read().select("line_id", "line")) == [
        (1, "no event")
    ]
    assert (tmp_path / "shared").is_dir() and not list(tmp_path.glob("shared/*/step-*"))

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shoptrail.incremental.daily_counts import DailyCounts
from shoptrail.incremental.order_state import OrderState
from shoptrail.operators.lookup import create_dataframe
from shoptrail.order_model import ARCHIVE_SCHEMA
from shoptrail.queries import inputs, orders
from shoptrail.queries.catalog import equivalent_sql
from tests.awkward_data import write_table
from tests.helpers import assert_same_rows, run_sql, to_sorted_tuples, parse_utc


def test_order_state_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    events_df = inputs.events(spark, awkward_dir)
    for bucket in (2, 0, 2, 1, 0):
        batch_df = events_df.filter(pmod(F.hash("logged_at"), lit(3)) == bucket)
        OrderState(spark, tmp_path).apply(batch_df, f"part {bucket}")
    assert_same_rows(
        OrderState(spark, tmp_path).read(),
        run_sql(awkward_dir, orders.ORDER_STATE_UPSERT_SQL),
    )


def test_order_state_resumes_from_first_unapplied_month(
    spark, data_root, tmp_path, stop_after_commits
):
    input_dir = data_root / "sf0.001"
    state_df = stop_after_commits(
        lambda: orders.order_state_upsert(spark, input_dir, tmp_path)
    )
    assert_same_rows(state_df, run_sql(input_dir, orders.ORDER_STATE_UPSERT_SQL))


def test_order_state_completes_partially_loaded_month(spark, awkward_dir, tmp_path):
    events_df = inputs.events(spark, awkward_dir)
    OrderState(spark, tmp_path).apply_by_month(
        events_df.filter(col("logged_at") < parse_utc("2024-02-03"))
    )
    OrderState(spark, tmp_path).apply_by_month(events_df)
    assert_same_rows(
        OrderState(spark, tmp_path).read(),
        run_sql(awkward_dir, orders.ORDER_STATE_UPSERT_SQL),
    )


def test_daily_counts_recover_from_interruption_after_each_commit(
    spark, awkward_dir, tmp_path, stop_after_commits
):
    counts_df = stop_after_commits(
        lambda: orders.daily_stage_counts_refresh(spark, awkward_dir, tmp_path)
    )
    assert_same_rows(
        counts_df, run_sql(awkward_dir, orders.DAILY_STAGE_COUNTS_REFRESH_SQL)
    )


def test_load_rewrites_only_affected_days_and_deduplicates_redeliveries(
    spark, tmp_path
):
    def load_batch(batch_id, *events):
        rows = [
            {
                "event_id": event_id,
                "event_name": event_name,
                "shipped_date": parse_utc(day),
            }
            for event_id, event_name, day in events
        ]
        DailyCounts(spark, tmp_path).load(
            create_dataframe(spark, rows, ARCHIVE_SCHEMA), batch_id
        )

    first_batch = [
        ("1", "A", "2024-03-01"),
        ("2", "A", "2024-03-02"),
        ("3", "B", "2024-03-02"),
    ]
    load_batch("first", *first_batch)
    load_batch("second", ("2", "A", "2024-03-02"), ("4", "A", "2024-03-02"))
    load_batch("first", *first_batch)
    assert to_sorted_tuples(DailyCounts(spark, tmp_path).read()) == [
        (date(2024, 3, 1), "A", 1, "first"),
        (date(2024, 3, 2), "A", 2, "second"),
        (date(2024, 3, 2), "B", 1, "second"),
    ]


def make_order_created_event(event_id: str, order_id: str, day: str) -> dict:
    timestamps = {"created_date": parse_utc(day), "logged_at": parse_utc(day)}
    return {
        "event_id": event_id,
        "order_id": order_id,
        "event_name": "OrderCreated",
        **timestamps,
    }


@pytest.mark.parametrize(
    "query", [orders.order_state_upsert, orders.daily_stage_counts_refresh]
)
def test_rerun_processes_new_rows_with_equal_or_earlier_arrival_time(
    spark, tmp_path, query
):
    input_dir = tmp_path / "data"
    table_dir = tmp_path / "table"
    first_batch = [
        make_order_created_event("1", "a", "2024-01-10"),
        make_order_created_event("2", "a", "2024-03-20"),
    ]
    second_batch = [
        first_batch[1],
        make_order_created_event("3", "b", "2024-03-20"),
        make_order_created_event("4", "c", "2024-03-19"),
    ]
    for rows in (
        first_batch,
        second_batch,
        [make_order_created_event("5", "a", "2024-01-10")],
    ):
        write_table(input_dir, "order_events", rows, files=1)
        assert_same_rows(
            query(spark, input_dir, table_dir),
            run_sql(input_dir, equivalent_sql(query)),
        )
    commits = sorted(table_dir.rglob("commits/*"))
    query(spark, input_dir, table_dir)
    assert sorted(table_dir.rglob("commits/*")) == commits


def test_single_row_load_reads_only_affected_partitions(
    spark, tmp_path, partitions_read
):
    history = [
        make_order_created_event(f"e{i}", f"o{i}", f"1970-01-{i % 9 + 1:02d}")
        for i in range(200)
    ]
    history, single_row_df = (
        create_dataframe(spark, rows, ARCHIVE_SCHEMA)
        for rows in (history, history[4:5])
    )
    state = OrderState(spark, tmp_path / "state")
    counts = DailyCounts(spark, tmp_path / "counts")
    state.apply(history, "history")
    counts.load(history, "history")
    assert len(partitions_read(state.read)["state"]) >= 16
    assert (
        len(partitions_read(lambda: state.apply(single_row_df, "one row"))["state"])
        == 1
    )
    assert partitions_read(lambda: counts.load(single_row_df, "one row")) == {
        "ledger": {4}
    }

"""Tests for the analysis plans' business rules and parameters, using small hand-written datasets."""

import json
from datetime import date, timedelta

import pytest

from shoptrail.operators.lookup import create_dataframe
from shoptrail.order_model import ARCHIVE_SCHEMA, TOTAL
from shoptrail.plans import (
    app_log,
    attribution,
    averages,
    departments,
    lifecycle,
    order_quality,
    people,
    sales,
    stores,
)
from shoptrail.sources.app_log import parse_app_log
from shoptrail.sources.order_events import parse_order_json, parse_order_log
from shoptrail.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, create_lines_df, to_sorted_tuples, parse_utc


def timestamp_at_hour(hour):
    return parse_utc("2024-03-01") + timedelta(hours=hour)


def make_event(order_id, name="Any", **fields):
    dates = {
        column: timestamp_at_hour(value)
        for column, value in fields.items()
        if column.endswith(("_date", "_at"))
    }
    return {"order_id": order_id, "event_name": name, **fields, **dates}


@pytest.fixture
def archive(spark):
    return lambda *events: create_dataframe(spark, events, ARCHIVE_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 7])
def test_slowest_orders_exclude_missing_and_negative_durations(archive, partitions):
    events = archive(
        make_event("twice created", created_date=30),
        make_event("twice created", created_date=0),
        make_event("twice created", completed_date=72),
        make_event("never completed", created_date=0),
        make_event("never created", completed_date=900),
        make_event("slightly backward", created_date=23, completed_date=0),
        make_event("a day backward", created_date=24, completed_date=0),
    ).repartition(partitions)
    expected = [(1, "twice created", 3), (2, "slightly backward", 0)]
    assert to_sorted_tuples(lifecycle.top_slowest_orders(events, TOTAL)) == expected
    assert (
        to_sorted_tuples(lifecycle.top_slowest_orders_by_aggregator(events, TOTAL))
        == expected
    )


def test_rankings_support_ascending_order_and_break_ties_by_key(archive):
    events = archive(
        make_event("b", "Rare", created_date=0, completed_date=24),
        make_event("a", "Usual", created_date=0, completed_date=24),
        make_event("c", "Usual", created_date=0, completed_date=48),
    )
    assert to_sorted_tuples(lifecycle.event_counts(events, descending=False)) == [
        (1, "Rare", 1),
        (2, "Usual", 2),
    ]
    assert to_sorted_tuples(lifecycle.rank_by_duration(events, descending=False)) == [
        (1, "a", 1),
        (2, "b", 1),
        (3, "c", 2),
    ]


def test_daily_backlog_fills_date_gaps_and_never_closes_orders_before_creation(archive):
    events = archive(
        make_event("a", created_date=0, completed_date=72),
        make_event("b", created_date=24, completed_date=-99),
    )
    assert to_sorted_tuples(lifecycle.daily_backlog(events)) == [
        (date(2024, 3, 1), 1, 0, 1),
        (date(2024, 3, 2), 1, 1, 1),
        (date(2024, 3, 3), 0, 0, 1),
        (date(2024, 3, 4), 0, 1, 0),
    ]


def test_created_orders_keep_first_creation_event_even_with_null_customer(archive):
    events = archive(
        make_event(
            "o", event_id="2", created_date=0, logged_at=0, customer_id="second id"
        ),
        make_event(
            "o",
            event_id="1",
            created_date=0,
            logged_at=6,
            customer_id="second delivery",
        ),
        make_event("o", event_id="1", created_date=0, logged_at=5),
        make_event("o", event_id="0", logged_at=0, customer_id="undated"),
    )
    assert to_sorted_tuples(sales.get_created_orders(events)) == [
        ("o", None, None, timestamp_at_hour(0))
    ]


def test_expected_status_accepts_custom_lookup(archive):
    events = archive(
        make_event("o", "Held", status="ON_HOLD"),
        make_event("o", "OrderCreated", status="CREATED"),
    )
    schema = "event_name string, expected_status string, team string"
    checked_df = order_quality.with_expected_status(
        events, [("Held", "ON_HOLD", "fraud")], schema
    )
    assert to_sorted_tuples(checked_df.select("team", "status_matches")) == [
        ("fraud", True),
        (None, None),
    ]


def test_stack_traces_span_line_id_ranges_but_not_files(spark):
    error_line = "2024-03-01 09:00:00.000 ERROR 1 --- [main] shop.Cart : failed"
    lines = [
        (1, "a.log", "banner before any entry"),
        (2, "a.log", error_line),
        (3, "b.log", "belongs to no entry of its own file"),
        (2**17, "a.log", "Caused by: first.Cause: x"),
        (2**18, "a.log", ""),
        (2**50, "a.log", "Caused by: last.Cause"),
        (2**50 + 1, "a.log", error_line.replace("03-01", "02-30")),
        (2**50 + 2, "a.log", "continues an entry that isn't well-formed"),
    ]
    trace = "Caused by: first.Cause: x\n\nCaused by: last.Cause"
    traces_df = app_log.extract_stack_traces(
        create_dataframe(spark, lines, SCHEMAS["app_log"])
    )
    assert to_sorted_tuples(traces_df) == [
        (2, "a.log", "shop.Cart", "ERROR", 3, trace, "last.Cause")
    ]


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", [(None, "nowhere", None, False)]),
        ("right", [(None, None, 1.0, False)]),
    ],
)
def test_store_join_does_not_match_null_keys(spark, how, unmatched):
    addresses = create_dataframe(
        spark, [(("s",), "here"), ((None,), "nowhere")], SCHEMAS["store_addresses"]
    )
    ratings = create_dataframe(
        spark, [(("s",), None), (None, 1.0)], SCHEMAS["store_ratings"]
    )
    assert_same_rows(
        stores.join_addresses_to_ratings(addresses, ratings, how),
        [("s", "here", None, True), *unmatched],
    )


def test_rate_totals_accept_custom_combiner_functions(spark):
    def add_rates(totals, rates):
        non_null_rates = rates.drop_null().to_pylist()
        return totals[0] + sum(non_null_rates), totals[1] + len(non_null_rates)

    rates = create_dataframe(
        spark,
        [("a", 1), ("a", 8), ("a", None), (None, None)] * 5,
        SCHEMAS["airline_rates"],
    )
    totals = averages.rate_totals_by_combiner(
        rates, create=lambda first_batch: add_rates((0, 0), first_batch), add=add_rates
    )
    assert (
        to_sorted_tuples(totals)
        == to_sorted_tuples(averages.rate_totals(rates))
        == [("a", 45, 10), (None, None, 0)]
    )


def test_label_field_accepts_index_or_name_and_view_remains_queryable(spark):
    people_df = create_dataframe(
        spark, [("Ola", 13), ("Jan", 20)], "name string, age bigint"
    )
    by_position, by_name = (
        to_sorted_tuples(people.label_age_group(people_df, label_field=f, view="folk"))
        for f in (0, "name")
    )
    assert (
        by_position
        == by_name
        == [("Ola", 13, "Name: Ola", [("name", "Ola"), ("age", "13")])]
    )
    assert to_sorted_tuples(spark.sql("SELECT max(age) FROM folk")) == [(20,)]


def test_each_lifecycle_issue_is_reported_once(archive):
    def make_created_event(order_id, event_id="1", status="CREATED", **dates):
        return make_event(
            order_id, "OrderCreated", event_id=event_id, status=status, **dates
        )

    events = archive(
        *[make_created_event("delivered twice", created_date=0)] * 2,
        *(
            make_created_event("sent again", event_id, created_date=0)
            for event_id in "12"
        ),
        make_created_event("mislabelled", status="SHIPPED", created_date=0),
        make_created_event("undated"),
        make_event(
            "odd name", "ordercreated", event_id="1", status="CREATED", created_date=0
        ),
        make_event(
            "never created",
            "OrderValidated",
            event_id="2",
            status="VALIDATED",
            validated_date=1,
        ),
        make_created_event("backward", created_date=2),
        make_event(
            "backward",
            "OrderValidated",
            event_id="2",
            status="VALIDATED",
            validated_date=1,
        ),
    )
    assert to_sorted_tuples(order_quality.find_lifecycle_issues(events)) == [
        ("backward", "out_of_order"),
        ("mislabelled", "wrong_status"),
        ("never created", "missing_stage"),
        ("odd name", "unknown_event"),
        ("sent again", "repeated_stage"),
        ("undated", "missing_date"),
    ]


def test_open_orders_report_time_in_furthest_stage_as_of_latest_logged_event(archive):
    events = archive(
        make_event("stuck", created_date=50, approved_date=25, logged_at=50),
        make_event("done", created_date=0, completed_date=90, logged_at=96),
        make_event("undated", logged_at=3),
    )
    assert to_sorted_tuples(lifecycle.open_orders(events)) == [
        ("stuck", "approved", timestamp_at_hour(25), 2)
    ]


def test_errors_match_known_orders_case_insensitively_once_per_line(spark, archive):
    completed_id, open_id, unknown_id = (
        f"{letter * 8}-0000-4000-8000-000000000000" for letter in "abc"
    )
    messages = [
        ("ERROR", f"{completed_id} {completed_id}"),
        ("ERROR", f"{completed_id.upper()} {open_id} {unknown_id}"),
        ("WARN", open_id),
    ]
    lines = [
        f"2024-03-01 0{n}:00:00.000 {level} 1 --- [main] a.B : {text}"
        for n, (level, text) in enumerate(messages)
    ]
    events = archive(
        make_event(completed_id, completed_date=9), make_event(open_id, created_date=0)
    )
    result_df = app_log.orders_with_errors(
        parse_app_log(create_lines_df(spark, lines)), events
    )
    assert to_sorted_tuples(result_df) == [
        (completed_id, 2, timestamp_at_hour(0), timestamp_at_hour(1), True),
        (open_id, 1, timestamp_at_hour(1), timestamp_at_hour(1), False),
    ]


def make_clicks_df(spark, clicks):
    rows = [
        (line_id, kind, client, product, timestamp_at_hour(hour))
        for line_id, (kind, client, product, hour) in enumerate(clicks)
    ]
    schema = "line_id bigint, kind string, client_id string, product_id string, happened_at timestamp"
    return create_dataframe(spark, rows, schema)


def test_visit_conversion_requires_strictly_later_purchase(spark):
    visits = [
        ("buyer", "p", 1),
        ("buyer", "p", 2),
        ("buyer", "p", 3),
        ("hasty", "p", 5),
        ("browser", "p", 1),
    ]
    purchases = [("buyer", "p", 2), ("hasty", "p", 5), ("browser", "unseen", 2)]
    clicks = make_clicks_df(
        spark,
        [
            *(("visit", *row) for row in visits),
            *(("purchase", *row) for row in purchases),
        ],
    )
    assert to_sorted_tuples(attribution.product_conversion(clicks)) == [
        ("p", 5, 2, 3, 1, 1 / 3),
        ("unseen", 0, 1, 0, 0, None),
    ]
    assert to_sorted_tuples(attribution.summarise_unconverted_visits(clicks)) == [
        ("browser", "p", 1, timestamp_at_hour(1), timestamp_at_hour(1), False),
        ("buyer", "p", 2, timestamp_at_hour(2), timestamp_at_hour(3), True),
        ("hasty", "p", 1, timestamp_at_hour(5), timestamp_at_hour(5), True),
    ]


def test_skewed_key_purchases_join_only_time_bands_with_prior_visits(spark):
    rows = [("purchase", "hot", "p", hour) for hour in [*[0] * 200, 1, 4, 99]]
    rows += [("visit", "hot", "p", 1 + i // 7) for i in range(200)]
    rows += [
        ("visit", "calm", "p", 1),
        ("purchase", "calm", "p", 2),
        ("purchase", "calm", "p", 1),
    ]
    clicks = make_clicks_df(spark, rows)
    expected = [
        (purchase_line_id, visit_line_id)
        for purchase_line_id, purchase in enumerate(rows)
        for visit_line_id, visit in enumerate(rows)
        if (purchase[0], visit[0]) == ("purchase", "visit")
        and purchase[1] == visit[1]
        and visit[3] < purchase[3]
    ]
    pairs = attribution.join_purchases_to_prior_visits(clicks, band_rows=10)
    assert to_sorted_tuples(
        pairs.select("purchase_line_id", "visit_line_id")
    ) == to_sorted_tuples(expected)
    purchases, visits = attribution.salt_by_time_range(clicks, band_rows=10)
    assert (
        purchases.join(visits, [*attribution.CLIENT_PRODUCT_KEYS, "band"]).count()
        < len(expected) + 20
    )


def test_merge_event_logs_deduplicates_and_fills_gaps_from_either_source(spark):
    def make_payload(event_id, status):
        return json.dumps(
            {
                "id": event_id,
                "orderId": "o",
                "eventName": "Any",
                "status": status,
                "customerId": "c",
            }
        )

    text_log = [
        (5, "both", "text"),
        (3, "both", "text"),
        (7, "text", "first"),
        (6, "text", "second"),
    ]
    text_log = [
        f"2024-03-01 0{hour}:00:00.000 INFO 1 --- [t] OrderShipped:{make_payload(*fields)}"
        for hour, *fields in text_log
    ]
    json_log = [
        "cut {",
        "",
        make_payload("both", "first"),
        make_payload("both", "second"),
        make_payload("json", "first"),
    ]
    parsed_logs = parse_order_log(create_lines_df(spark, text_log)), parse_order_json(
        create_lines_df(spark, json_log)
    )
    assert to_sorted_tuples(
        order_quality.merge_event_logs(*parsed_logs).select(
            "found_in", "status", "customer_id", "logged_at"
        )
    ) == [
        ("both", "first", "c", timestamp_at_hour(3)),
        ("json", "first", "c", None),
        ("text", "first", None, timestamp_at_hour(6)),
    ]


def test_retention_cohorts_include_inactive_months_up_to_last_customer_order(archive):
    orders = [
        ("ann", -1),
        ("ann", -2),
        ("bob", -1),
        ("ann", 24 * 31),
        ("cy", 24 * 40),
        (None, 24 * 99),
    ]
    events = archive(
        *(
            make_event(str(n), created_date=hour, customer_id=customer_id)
            for n, (customer_id, hour) in enumerate(orders)
        )
    )
    assert to_sorted_tuples(sales.retention_cohorts(events.union(events))) == [
        (date(2024, 2, 1), 0, 2, 2, 3, 1.0),
        (date(2024, 2, 1), 1, 2, 0, 0, 0.0),
        (date(2024, 2, 1), 2, 2, 1, 1, 0.5),
        (date(2024, 4, 1), 0, 1, 1, 1, 1.0),
    ]


def test_payroll_suppresses_single_salary_groups_but_includes_them_in_rollups(spark):
    def make_department(record, *salaries):
        return "a", record, [None, *({"salary": salary} for salary in salaries)]

    max_int, site = 2**31 - 1, {"city": "Gdynia"}
    rows = [
        make_department({"id": "d1", "site": site}, max_int, max_int, None),
        make_department({"id": "d2", "site": site}, 1),
    ]
    departments_df = create_dataframe(
        spark, [*rows, make_department(None, 2, 3)], SCHEMAS["departments"]
    )
    assert_same_rows(
        departments.summarise_payroll(departments_df, function="own_pay", view="staff"),
        [
            ("department", "Gdynia", "d1", 3, 2, 2 * max_int, float(max_int)),
            ("department", None, None, 2, 2, 5, 2.5),
            ("city", "Gdynia", None, 4, 3, 2 * max_int + 1, (2 * max_int + 1) / 3),
            ("city", None, None, 2, 2, 5, 2.5),
            ("total", None, None, 6, 5, 2 * max_int + 6, (2 * max_int + 6) / 5),
        ],
    )
    assert to_sorted_tuples(
        spark.sql("SELECT own_pay(min(salary), count(city)) FROM staff")
    ) == [(0.25,)]

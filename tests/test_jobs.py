"""End-to-end tests that run the file-based jobs through the CLI on synthetic input files."""

import json
from datetime import timedelta

import pytest

from shoptrail import cli, jobs
from shoptrail.order_model import STAGES
from shoptrail.queries.catalog import all_queries
from shoptrail.session import DEFAULT_SETTINGS
from shoptrail.sources.bad_lines import FAIL
from tests.helpers import to_sorted_tuples, parse_utc


@pytest.fixture(autouse=True)
def restore_settings(spark, setting):
    for key, value in DEFAULT_SETTINGS.items():
        setting(key, spark.conf.get(key, None) or value)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a CLI command and return its output rows. Each list of lines is written to a file and passed by path."""

    def run_command(*arguments):
        work_dir = tmp_path_factory.mktemp("command")
        argv = []
        for i, argument in enumerate(arguments):
            if isinstance(argument, list):
                (work_dir / f"{i}.txt").write_text(
                    "".join(f"{line}\n" for line in argument)
                )
                argument = work_dir / f"{i}.txt"
            argv.append(str(argument))
        cli.main([*argv, "--output", str(work_dir / "result")])
        return to_sorted_tuples(spark.read.parquet(str(work_dir / "result")))

    return run_command


def make_order_payloads(order_id: str, *hour_offsets: float | None) -> list[dict]:
    """Build payloads in stage order, offset in hours from noon on the day before DST starts. None skips a stage."""
    return [
        {
            "id": f"{order_id}-{stage.name}",
            "orderId": order_id,
            "eventName": stage.event_name,
            "status": stage.status,
            stage.json_field: f"{parse_utc('2024-03-30 12:00') + timedelta(hours=offset):%Y-%m-%dT%H:%M:%S}.000Z",
        }
        for stage, offset in zip(STAGES, hour_offsets)
        if offset is not None
    ]


PAYLOADS = [
    *make_order_payloads("clean", 0, 1, 2, 3, 48),
    *make_order_payloads("repeated", 0, 1, 2, 3, 250),
    *make_order_payloads("repeated", 5),
    *make_order_payloads("gap", 0, None, 2, 100, 130),
    *make_order_payloads("backward", 0, 1, 2, 3, -30),
    *make_order_payloads("open", 0, 1),
]


def test_log_report_durations_require_one_event_per_stage(run):
    lines = [
        f"2024-03-01 00:00:00.000 INFO 1 --- [t] {event['eventName']}:{json.dumps(event)}"
        for event in PAYLOADS
    ]
    assert run("order-log-reports", lines) == []
    assert run("order-log-reports", lines, "--slowest-orders") == [
        ("slowest_orders", 1, "clean", 2),
        ("slowest_orders", 2, "backward", -1),
    ]
    assert run("order-log-reports", lines, "--slowest-shipments", "--top", 1) == [
        ("slowest_shipments", 1, "gap", 4)
    ]


@pytest.mark.parametrize(
    ("options", "clean_days"), [([], 1), (["--source-zone", "UTC"], 2)]
)
def test_json_reports_compute_durations_in_source_timezone_for_orders_with_both_dates(
    run, options, clean_days
):
    rows = run(
        "order-json-reports",
        [json.dumps(event) for event in PAYLOADS],
        "--slowest-orders",
        *options,
    )
    assert [row[2:] for row in rows] == [
        ("repeated", 10),
        ("gap", 5),
        ("clean", clean_days),
    ]


def test_app_log_stats_report_level_of_earliest_entry(run):
    entries = [("09:00:02", "DEBUG"), ("09:00:01", " WARN"), ("09:00:01", " INFO")]
    lines = [
        f"2024-03-01 {time_str}.000 {level} 5 --- [main] shop.Cart : x"
        for time_str, level in entries
    ]
    assert run("app-log-stats", [*lines, "banner"]) == [
        ("shop.Cart", "main", parse_utc("2024-03-01").date(), 3, "INFO")
    ]


def test_repeat_purchase_counts_earlier_visits_again(run):
    visits = [f"01.03.2024 10:00:0{second} c1 p1" for second in (1, 1, 2, 9)]
    purchases = [
        "01.03.2024 10:00:02 c1 p1 a",
        "02.03.2024 08:00:00 c1 p1 b",
        "02.03.2024 08:00:00 c2 p1 c",
    ]
    assert run("visits-before-purchase", visits, purchases) == [("c1", "p1", 6)]


def test_top_words_is_case_sensitive_and_counts_empty_tokens(run):
    rows = run("top-words", ["To be, or  not to b-e.  ", "", "   ", "..."], "--top", 3)
    assert rows == [(1, "", 3), (2, "be", 2), (3, "To", 1)]


def test_people_commands(run):
    people = ["Ola, 18", " Jan ,+013", "Ewa, 40", "nobody"]
    assert run("adult-count", people) == [(2,)]
    assert [row[:3] for row in run("teenagers", people)] == [
        (" Jan ", 13, "Name:  Jan "),
        ("Ola", 18, "Name: Ola"),
    ]
    assert run("label-rows", ["a, b"], "--columns", "x", "y", "z") == [
        ("a", "b", None, "Name: a")
    ]
    assert run("age-profile", ['{"name": "Ola"}', "{}"]) == [(None, None, 2, None)]
    employees = [*['{"salary": 999999999}'] * 3, '{"salary": 3}', '{"name": "Jan"}']
    assert (
        run("average-salary", employees)
        == run("average-salary-sql", employees)
        == [(750_000_000.0,)]
    )


def test_training_logs_each_iteration_and_saves_model_for_streaming_inference(
    run, tmp_path, caplog
):
    lines = [f"{int(i > 0)} 3:{i / 10}" for i in range(-30, 30)]
    (report,) = run(
        "train-classifier", lines, "--max-iterations", 2, "--model", tmp_path / "model"
    )
    assert (report[0], report[1], report[4], report[6]) == (60, 3, 2, 1.0)
    assert sum("objective after" in message for message in caplog.messages) == 3

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "new.txt").write_text("0 3:-9\n1 3:9\n")
    options = ["--text", "--model", tmp_path / "model", "--folder", tmp_path / "job"]
    scores = run("stream", "example-scores", tmp_path / "inbox", *options)
    assert [(label, score > 0.5) for _, label, score in scores] == [
        (0, False),
        (1, True),
    ]


def test_generated_order_logs_contain_same_valid_events_in_both_formats(
    spark, tmp_path
):
    cli.main(
        [
            "generate-order-logs",
            str(tmp_path / "log"),
            str(tmp_path / "json"),
            "--count",
            "40",
        ]
    )
    log_events, json_events = (
        to_sorted_tuples(
            jobs.ingest(
                spark, tmp_path / file_format, f"order_{file_format}", FAIL
            ).drop("line_id", "log_file", "logged_at")
        )
        for file_format in ("log", "json")
    )
    assert log_events == json_events and 160 < len(log_events) <= 200


def test_streaming_job_consumes_generated_clickstream(run, tmp_path):
    log_dirs = [str(tmp_path / "visits"), str(tmp_path / "purchases")]
    cli.main(["generate-clickstream", *log_dirs, "--count", "300"])
    options = ["--text", "--files-per-batch", 5, "--folder", tmp_path / "job"]
    rows = run("stream", "visits-before-purchase", *log_dirs, *options)
    assert 10 < len(rows) < 60
    assert all(
        purchased_at - visited_at == timedelta(seconds=1)
        for *_, purchased_at, _, visited_at in rows
    )


def test_cli_lists_queries_and_prints_results(data_dir, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    cli.main(["query", "top_customers", data_dir, "--show", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_query_accepts_only_options_in_its_signature(spark, run, data_dir, tmp_path):
    assert len(run("query", "slowest_orders", data_dir, "--top", 3)) == 3
    quarantined_rows = run(
        "query", "order_log_quarantine", data_dir, "--folder", tmp_path
    )
    assert quarantined_rows == to_sorted_tuples(spark.read.parquet(str(tmp_path)))
    with pytest.raises(SystemExit, match="takes no folder"):
        run("query", "slowest_orders", data_dir, "--folder", tmp_path)


def test_keep_bad_lines_policy_requires_quarantine_path():
    with pytest.raises(SystemExit):
        cli.main(["adult-count", "people.txt", "--bad-lines", "keep"])

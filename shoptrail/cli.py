"""Command-line interface with one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail import jobs
from shoptrail.generators import DEFAULT_SEED, DEFAULT_START
from shoptrail.ml.logistic import DEFAULT_TRAINING, TrainingConfig
from shoptrail.ml.split import DEFAULT_SPLIT, Split
from shoptrail.plans.order_reports import ReportSelection
from shoptrail.queries.catalog import all_queries
from shoptrail.session import get_session
from shoptrail.sinks.tables import write_and_reload
from shoptrail.sources.arrivals import read_parquet_stream, read_text_stream
from shoptrail.sources.bad_lines import ACTIONS, BadLinePolicy
from shoptrail.sources.tables import SCHEMAS
from shoptrail.storage import temporary_steps
from shoptrail.streaming import app_log, clickstream, orders, scoring

# Streaming job name -> (job class, input table types).
STREAM_JOBS = {
    "order-log-ingest": (orders.OrderLogIngest, ["order_log"]),
    "hourly-event-counts": (orders.HourlyEventCounts, ["order_events"]),
    "order-completion": (orders.OrderCompletion, ["order_events"]),
    "overdue-shipments": (orders.OverdueShipments, ["order_events"]),
    "top-customers": (orders.TopCustomers, ["order_events"]),
    "visits-before-purchase": (
        clickstream.VisitsBeforePurchase,
        ["visit_log", "purchase_log"],
    ),
    "visit-sessions": (clickstream.VisitSessions, ["visit_log"]),
    "error-share-alerts": (app_log.ErrorShareAlerts, ["app_log"]),
    "example-scores": (scoring.ExampleScores, ["libsvm_lines"]),
}

Runner = Callable[[SparkSession, Namespace], DataFrame | None]


class _SubcommandBuilder:
    """Registers subcommands with their common options."""

    def __init__(self, parser: ArgumentParser):
        self._commands = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self,
        name: str,
        summary: str,
        runner: Runner | None,
        *path_args: str,
        gives_table: bool = True,
    ) -> ArgumentParser:
        command = self._commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=runner, on_bad_line="drop", quarantine=None)
        for path_arg in path_args:
            command.add_argument(path_arg)
        if gives_table:
            command.add_argument(
                "--output", metavar="FOLDER", help="store the whole result as Parquet"
            )
            command.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="rows to print otherwise",
            )
        return command

    def add_parsing(
        self, name: str, summary: str, runner: Runner, *path_args: str
    ) -> ArgumentParser:
        command = self.add(name, summary, runner, *(path_args or ["path"]))
        command.add_argument(
            "--bad-lines", dest="on_bad_line", choices=ACTIONS, default="drop"
        )
        command.add_argument(
            "--quarantine", metavar="FOLDER", help="where '--bad-lines keep' puts them"
        )
        return command


def _make_path_runner(job: Callable[..., DataFrame]) -> Runner:
    return lambda spark, args: job(spark, args.path, bad_lines=args.bad_lines)


def _add_order_report_commands(commands: _SubcommandBuilder) -> None:
    def get_report_selection(args: Namespace) -> ReportSelection:
        return ReportSelection(
            **{
                field.name: getattr(args, field.name)
                for field in fields(ReportSelection)
            }
        )

    log_command = commands.add_parsing(
        "order-log-reports",
        "order reports from a text event log",
        lambda spark, args: jobs.report_on_order_log(
            spark, args.path, get_report_selection(args), args.top, args.bad_lines
        ),
    )
    json_command = commands.add_parsing(
        "order-json-reports",
        "order reports from JSON event files",
        lambda spark, args: jobs.report_on_order_json(
            spark,
            args.path,
            get_report_selection(args),
            args.top,
            args.source_zone,
            args.bad_lines,
        ),
    )
    json_command.add_argument(
        "--source-zone",
        default=jobs.ORDER_JSON_ZONE,
        help="the zone the dates were written in",
    )
    for command in (log_command, json_command):
        command.add_argument("--top", type=int, default=10, help="rows per report")
        for field in fields(ReportSelection):
            command.add_argument(
                f"--{field.name.replace('_', '-')}",
                action="store_true",
                help="run this report",
            )


def _add_log_commands(commands: _SubcommandBuilder) -> None:
    commands.add_parsing(
        "ingest",
        "turn text files into a typed table",
        lambda spark, args: jobs.ingest(spark, args.path, args.format, args.bad_lines),
    ).add_argument("--format", required=True, choices=jobs.PARSERS)
    commands.add_parsing(
        "app-log-stats",
        "lines per logger, thread and day",
        _make_path_runner(jobs.summarise_app_log),
    )
    commands.add_parsing(
        "visits-before-purchase",
        "visits that preceded purchases, per client and product",
        lambda spark, args: jobs.count_visits_before_purchase(
            spark, args.visits, args.purchases, args.bad_lines
        ),
        "visits",
        "purchases",
    )
    commands.add(
        "top-words",
        "the most frequent words of text files",
        lambda spark, args: jobs.find_top_words(spark, args.path, args.top),
        "path",
    ).add_argument("--top", type=int, default=3)


def _add_people_commands(commands: _SubcommandBuilder) -> None:
    for name, summary, job in (
        (
            "adult-count",
            "the number of adults in '<name>, <age>' files",
            jobs.count_adults,
        ),
        (
            "teenagers",
            "labels for the teenagers in '<name>, <age>' files",
            jobs.label_teenagers,
        ),
        ("age-profile", "people per age in JSON files", jobs.profile_ages),
        ("average-salary", "the mean salary in JSON files", jobs.average_salary),
        (
            "average-salary-sql",
            "the same through a registered SQL aggregate",
            jobs.average_salary_by_sql,
        ),
    ):
        commands.add_parsing(name, summary, _make_path_runner(job))
    commands.add(
        "label-rows",
        "comma-separated files as labelled string columns",
        lambda spark, args: jobs.label_delimited_rows(spark, args.path, args.columns),
        "path",
    ).add_argument("--columns", nargs="+", default=["name", "age"])


def _add_classifier_command(commands: _SubcommandBuilder) -> None:
    def run(spark: SparkSession, args: Namespace) -> DataFrame:
        split = Split(args.train_share, 1 - args.train_share, args.seed)
        training_config = TrainingConfig(
            args.penalty, args.max_iterations, args.tolerance
        )
        return jobs.evaluate_classifier(
            spark, args.path, split, training_config, args.model, args.bad_lines
        )

    command = commands.add_parsing(
        "train-classifier", "train and test logistic regression on LIBSVM files", run
    )
    command.add_argument("--train-share", type=float, default=DEFAULT_SPLIT.train_share)
    command.add_argument("--seed", type=int, default=DEFAULT_SPLIT.seed)
    command.add_argument("--penalty", type=float, default=DEFAULT_TRAINING.penalty)
    command.add_argument(
        "--max-iterations", type=int, default=DEFAULT_TRAINING.max_iterations
    )
    command.add_argument("--tolerance", type=float, default=DEFAULT_TRAINING.tolerance)
    command.add_argument("--model", metavar="FOLDER", help="save the classifier here")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_generator_commands(commands: _SubcommandBuilder) -> None:
    order_logs_command = commands.add(
        "generate-order-logs",
        "append made-up orders to a text event log and to JSON files",
        lambda spark, args: jobs.write_synthetic_order_logs(
            spark,
            args.log_folder,
            args.json_folder,
            args.count,
            args.seed,
            args.start,
            args.unfinished_share,
        ),
        "log_folder",
        "json_folder",
        gives_table=False,
    )
    order_logs_command.add_argument("--unfinished-share", type=float, default=0.1)
    clickstream_command = commands.add(
        "generate-clickstream",
        "write made-up visit and purchase logs",
        lambda spark, args: jobs.write_synthetic_clickstream(
            spark,
            args.visit_folder,
            args.purchase_folder,
            args.count,
            args.seed,
            args.start,
            args.mode,
        ),
        "visit_folder",
        "purchase_folder",
        gives_table=False,
    )
    clickstream_command.add_argument(
        "--mode",
        choices=("error", "append", "overwrite"),
        default="error",
        help="if a folder exists",
    )
    for command, unit in (
        (order_logs_command, "orders"),
        (clickstream_command, "visits"),
    ):
        command.add_argument(
            "--count", type=int, required=True, help=f"the number of {unit}"
        )
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
        command.add_argument(
            "--start",
            type=_parse_timestamp,
            default=DEFAULT_START,
            help="an ISO time, by default in UTC",
        )


def _validate_job_options(job: Callable, name: str, **options) -> dict:
    """Return the options that are not None, exiting if the job doesn't accept one of them."""
    provided = {option: value for option, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{name} takes no {' or '.join(sorted(unsupported))}")
    return provided


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    job_class, tables = STREAM_JOBS[args.job]
    if len(args.inputs) != len(tables) or (args.text and "order_events" in tables):
        raise SystemExit(
            f"{args.job} takes one folder for each of {tables}; events must be Parquet"
        )
    streams = [
        (
            read_text_stream(spark, path, args.files_per_batch)
            if args.text
            else read_parquet_stream(spark, path, SCHEMAS[table], args.files_per_batch)
        )
        for path, table in zip(args.inputs, tables)
    ]
    job = job_class(
        spark,
        args.folder,
        **_validate_job_options(job_class, args.job, model_folder=args.model),
    )
    job.start(*streams, interval=args.interval).awaitTermination()
    return job.result()


def _add_stream_commands(commands: _SubcommandBuilder) -> None:
    command = commands.add(
        "stream", "run or resume a streaming job on arriving files", _run_stream
    )
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("inputs", nargs="+", help="the folders in which files arrive")
    command.add_argument(
        "--folder", required=True, help="where the job keeps its progress and tables"
    )
    command.add_argument(
        "--text", action="store_true", help="the files are plain text, not Parquet"
    )
    command.add_argument(
        "--model", metavar="FOLDER", help="the saved classifier for example-scores"
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    query = all_queries()[args.name]
    return query(
        spark,
        args.data_dir,
        **_validate_job_options(query, args.name, folder=args.folder, k=args.top),
    )


def _add_catalog_commands(commands: _SubcommandBuilder) -> None:
    commands.add("list", "list the ready-made queries", None, gives_table=False)
    command = commands.add(
        "query", "run a ready-made query on a folder of Parquet tables", _run_query
    )
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--folder", help="where a query that maintains a stored table keeps it"
    )
    command.add_argument(
        "--top", type=int, metavar="K", help="the length of a top list"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="shoptrail", description="Spark jobs for order events, clicks and logs."
    )
    commands = _SubcommandBuilder(parser)
    _add_order_report_commands(commands)
    _add_log_commands(commands)
    _add_people_commands(commands)
    _add_classifier_command(commands)
    _add_generator_commands(commands)
    _add_stream_commands(commands)
    _add_catalog_commands(commands)
    return parser


@temporary_steps()
def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write or print its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        args.bad_lines = BadLinePolicy(args.on_bad_line, args.quarantine)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(message)s")
    jobs.log.setLevel(logging.INFO)
    result = args.run(get_session(f"shoptrail {args.command}"), args)
    if result is not None and args.output:
        write_and_reload(result, args.output)
    elif result is not None:
        sort_columns = [
            name for name in ("report", "place") if name in result.columns[:2]
        ]
        (
            result.orderBy(result.columns[0], *sort_columns) if sort_columns else result
        ).show(args.show, truncate=False)

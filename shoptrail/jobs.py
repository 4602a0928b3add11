"""End-to-end jobs over text files. Every path may be local or on a remote file system."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.generators import DEFAULT_SEED, DEFAULT_START
from shoptrail.generators.clickstream import generate_clickstream
from shoptrail.generators.order_events import (
    generate_order_events,
    generate_writer_columns,
)
from shoptrail.ml import logistic
from shoptrail.ml.split import DEFAULT_SPLIT, Split
from shoptrail.operators.aggregator import Aggregator
from shoptrail.plans import app_log, attribution, averages, people, words
from shoptrail.plans.order_reports import (
    NO_REPORTS,
    ReportSelection,
    build_order_reports,
)
from shoptrail.sinks.clickstream import export_clickstream
from shoptrail.sinks.order_events import append_event_json, append_event_log
from shoptrail.sources.app_log import parse_app_log
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.clickstream import (
    parse_clickstream,
    parse_purchases,
    parse_visits,
)
from shoptrail.sources.libsvm import parse_examples
from shoptrail.sources.lines import read_lines
from shoptrail.sources.order_events import parse_order_json, parse_order_log
from shoptrail.sources.people import (
    PEOPLE_FEEDS,
    parse_employees,
    parse_people,
    parse_people_inferring_schema,
    parse_string_columns,
)

log = logging.getLogger(__name__)

# The order service writes local time to its JSON files, even though the timestamps end in Z.
ORDER_JSON_ZONE = "Europe/Warsaw"

PARSERS = {
    "order_log": parse_order_log,
    "order_json": parse_order_json,
    "app_log": parse_app_log,
    "visit_log": parse_visits,
    "purchase_log": parse_purchases,
    "libsvm": parse_examples,
    "employees_json": parse_employees,
    **{feed: partial(parse_people, feed=feed) for feed in PEOPLE_FEEDS},
}


def ingest(
    spark: SparkSession, path: str, text_format: str, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Parse text files in one of the ``PARSERS`` formats into a typed DataFrame."""
    return PARSERS[text_format](read_lines(spark, path), bad_lines=bad_lines)


def report_on_order_log(
    spark: SparkSession,
    path: str,
    reports: ReportSelection = NO_REPORTS,
    k: int = 10,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Build the selected reports from a text event log. Durations exclude orders with missing or duplicate events."""
    return build_order_reports(
        parse_order_log(read_lines(spark, path), bad_lines),
        reports,
        k,
        by_event_count=True,
    )


def report_on_order_json(
    spark: SparkSession,
    path: str,
    reports: ReportSelection = NO_REPORTS,
    k: int = 10,
    source_zone: str = ORDER_JSON_ZONE,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Build the selected reports from JSON event files whose timestamps are local times in ``source_zone``."""
    events = parse_order_json(read_lines(spark, path), bad_lines, source_zone)
    return build_order_reports(events, reports, k, rarest_first=True)


def summarise_app_log(
    spark: SparkSession, path: str, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Count application log lines per logger, thread and day."""
    return app_log.daily_thread_stats(parse_app_log(read_lines(spark, path), bad_lines))


def count_visits_before_purchase(
    spark: SparkSession,
    visit_path: str,
    purchase_path: str,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Count the visits that preceded purchases, per client and product."""
    clicks = parse_clickstream(
        read_lines(spark, visit_path), read_lines(spark, purchase_path), bad_lines
    )
    return attribution.visits_before_purchase(clicks)


def find_top_words(
    spark: SparkSession, source: str | DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most frequent words in text files, or in a DataFrame with a ``text`` column."""
    if isinstance(source, DataFrame):
        return words.top_words(source, k)
    return words.top_words(read_lines(spark, source), k, column="line")


def count_adults(
    spark: SparkSession, path: str, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Count the adults in files of ``<name>, <age>`` lines."""
    return people.adult_count(
        parse_people(read_lines(spark, path), bad_lines=bad_lines)
    )


def profile_ages(
    spark: SparkSession,
    path: str,
    view: str = "people",
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Count people by age in JSON files, inferring the schema from the data."""
    return people.age_distribution(
        parse_people_inferring_schema(read_lines(spark, path), bad_lines), view
    )


def label_teenagers(
    spark: SparkSession,
    path: str,
    label_field: int | str = "name",
    view: str = "people",
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Return the teenagers in files of ``<name>, <age>`` lines, each with a label and a field map."""
    people_df = parse_people(read_lines(spark, path), bad_lines=bad_lines)
    return people.label_age_group(people_df, label_field=label_field, view=view)


def label_delimited_rows(
    spark: SparkSession,
    path: str,
    columns: str | Sequence[str] = "name age",
    view: str = "people",
) -> DataFrame:
    """Parse comma-separated lines into string ``columns`` (a list or space-separated names) and label by the first."""
    column_names = columns.split() if isinstance(columns, str) else columns
    return people.label_rows(
        parse_string_columns(read_lines(spark, path), column_names), view=view
    )


def average_salary(
    spark: SparkSession,
    path: str,
    mean: Aggregator = averages.MEAN,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Compute the mean salary from employee JSON files with a user-defined aggregate."""
    return averages.average_salary(
        parse_employees(read_lines(spark, path), bad_lines), mean
    )


def average_salary_by_sql(
    spark: SparkSession,
    path: str,
    function: str = "salary_mean",
    view: str = "employees",
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Compute the mean salary from employee JSON files with a SQL aggregate registered as ``function``."""
    return averages.average_salary_by_sql(
        parse_employees(read_lines(spark, path), bad_lines), function, view
    )


def evaluate_classifier(
    spark: SparkSession,
    path: str,
    split: Split = DEFAULT_SPLIT,
    training: logistic.TrainingConfig = logistic.DEFAULT_TRAINING,
    model_folder: str | None = None,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Train and evaluate a classifier on a train/test split of a LIBSVM file, logging each iteration's loss."""
    examples = parse_examples(read_lines(spark, path), bad_lines)
    classifier, summary = logistic.train_and_evaluate(examples, split, training)
    for iteration, loss in enumerate(classifier.losses):
        log.info("objective after %d iterations: %.9f", iteration, loss)
    if model_folder:
        classifier.save(spark, model_folder)
    return summary


def write_synthetic_order_logs(
    spark: SparkSession,
    log_folder: str,
    json_folder: str,
    order_count: int,
    seed: int = DEFAULT_SEED,
    start: datetime = DEFAULT_START,
    incomplete_fraction: float = 0.1,
) -> None:
    """Append the same load-test events to a text log and to JSON files."""
    events = generate_order_events(spark, order_count, seed, start, incomplete_fraction)
    append_event_log(events, log_folder, **generate_writer_columns(seed))
    append_event_json(events, json_folder)


def write_synthetic_clickstream(
    spark: SparkSession,
    visit_folder: str,
    purchase_folder: str,
    visit_count: int,
    seed: int = DEFAULT_SEED,
    start: datetime = DEFAULT_START,
    mode: str = "error",
) -> None:
    """Write load-test visit and purchase logs with the given Spark save ``mode``."""
    clicks = generate_clickstream(spark, visit_count, seed, start)
    visits = clicks.filter(attribution.is_visit())
    purchases = clicks.filter(attribution.is_purchase())
    export_clickstream(visits, purchases, visit_folder, purchase_folder, mode=mode)

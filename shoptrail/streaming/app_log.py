"""Streaming error-rate alerts for application logs."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shoptrail.plans.app_log import is_error
from shoptrail.sources.app_log import parse_app_log
from shoptrail.streaming.job import StreamJob


class ErrorShareAlerts(StreamJob):
    """Maintains an alert for each logger and sliding window with a high error rate.

    An alert requires at least ``min_errors`` errors and an error rate of at least ``min_share``.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: str = "10 minutes",
        slide: str = "5 minutes",
        min_errors: int = 3,
        min_share: Fraction = Fraction(1, 5),
    ):
        super().__init__(spark, folder)
        self.window, self.slide = window, slide
        self.min_errors = min_errors
        self.min_share = min_share
        schema = "logger string, window_start timestamp, line_count bigint, error_count bigint"
        self.alerts = self._table("alerts", schema, ["logger", "window_start"])

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return (
            parse_app_log(lines_df)
            .groupBy("logger", F.window("logged_at", self.window, self.slide))
            .agg(
                count("*").alias("line_count"),
                count_if(is_error()).alias("error_count"),
            )
            # Counts never decrease, so a window below the threshold has no existing alert to delete.
            .filter(col("error_count") >= self.min_errors)
            .withColumn("window_start", col("window.start"))
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        is_alert = (
            col("error_count") * self.min_share.denominator
            >= col("line_count") * self.min_share.numerator
        )
        self.alerts.upsert(
            batch_df.filter(is_alert), batch_id, remove=batch_df.filter(~is_alert)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

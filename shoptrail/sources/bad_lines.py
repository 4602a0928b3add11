"""Policies for handling malformed input lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, format_string

from shoptrail.storage import materialize

ACTIONS = ("drop", "keep", "fail")
# Columns that identify a line's source. An input may have only some of them.
_LINEAGE_COLUMNS = ("kind", "line_id", "log_file", "feed")


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their lineage columns and rejection ``reason``."""
    lineage_columns = [
        name for name in _LINEAGE_COLUMNS if name in classified_df.columns
    ]
    return classified_df.filter(col("reason").isNotNull()).select(
        *lineage_columns, "reason", "line"
    )


@dataclass(frozen=True)
class BadLinePolicy:
    """Policy for malformed lines: ``drop``, ``keep`` (append to the Parquet folder ``quarantine``) or ``fail``."""

    action: str = "drop"
    quarantine: str | None = None

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, not {self.action!r}")
        if (self.action == "keep") != (self.quarantine is not None):
            raise ValueError(
                "a quarantine folder goes with the action 'keep', and only with it"
            )

    def apply(self, classified_df: DataFrame, keep_text: bool = False) -> DataFrame:
        """Apply the policy to a ``classify_*`` result and return the valid rows.

        The raw ``line`` column is dropped unless ``keep_text`` is set.
        """
        is_valid = col("reason").isNull()
        if self.action == "keep":
            classified_df = materialize(classified_df)
            get_rejected_lines(classified_df).write.mode("append").parquet(
                str(self.quarantine)
            )
        elif self.action == "fail":
            error_message = format_string("malformed line (%s): %s", "reason", "line")
            is_valid = assert_true(is_valid, error_message).isNull()
        valid_df = classified_df.filter(is_valid).drop("reason")
        return valid_df if keep_text else valid_df.drop("line")


DROP = BadLinePolicy("drop")
FAIL = BadLinePolicy("fail")

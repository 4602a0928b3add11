"""Parse labelled sparse vectors in LIBSVM format: ``<label> <index>:<value> ...``, with ascending 1-based indices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    lit,
    ltrim,
    regexp_extract_all,
    sort_array,
    substring_index,
    when,
)

from shoptrail.functions.logic import is_finite
from shoptrail.operators.evaluation import with_columns_evaluated_once
from shoptrail.sources.bad_lines import DROP, BadLinePolicy

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_LINE_PATTERN = rf"\A *+{_NUMBER_PATTERN}(?: ++\d{{1,6}}+:{_NUMBER_PATTERN})*+ *+\z"


def classify_examples(lines: DataFrame) -> DataFrame:
    """Add ``label``, ``indices`` and ``values`` (both as given in the input), and ``reason``.

    Spark's built-in LIBSVM reader fails on the first malformed line and doesn't track each row's source line.
    """
    line, label, indices, values = map(col, ("line", "label", "indices", "values"))
    parsed_df = with_columns_evaluated_once(
        lines,
        label=when(
            line.rlike(_LINE_PATTERN),
            substring_index(ltrim(line), " ", 1).try_cast("double"),
        ),
        indices=regexp_extract_all(line, lit(r" (\d++):")).try_cast("array<int>"),
        values=regexp_extract_all(line, lit(r":([^ ]++)")).try_cast("array<double>"),
    )
    reason = (
        when(label.isNull(), "bad_layout")
        .when((label != 0) & (label != 1), "bad_label")
        .when(
            (array_min(indices) < 1) | (indices != array_distinct(sort_array(indices))),
            "bad_index",
        )
        .when(
            ~is_finite(array_min(values)) | ~is_finite(array_max(values)), "bad_value"
        )
    )
    return parsed_df.withColumns({"label": F.abs(label), "reason": reason})


def parse_examples(lines: DataFrame, bad_lines: BadLinePolicy = DROP) -> DataFrame:
    """Parse LIBSVM lines into examples with binary labels (0 or 1)."""
    return bad_lines.apply(classify_examples(lines))

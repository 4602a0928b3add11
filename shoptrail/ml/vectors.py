"""Helpers for converting parsed examples (``indices`` and ``values``) into feature vectors for Spark's solver."""

import json
from collections.abc import Sequence

from pyspark.mllib.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    exp,
    from_json,
    get,
    greatest,
    lit,
    log1p,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import StructField, StructType


def max_feature_index() -> Column:
    """Return an aggregate expression for the largest feature index in any example, or 0 if there is none."""
    return coalesce(F.max(array_max("indices")), lit(0))


def count_features(examples: DataFrame) -> int:
    """Return the number of features, defined as the largest feature index present."""
    return examples.agg(max_feature_index()).first()[0]


def feature_value(index: int) -> Column:
    """Return the value of feature ``index``, or 0 where it is absent."""
    position = array_position("indices", index).cast("int")
    return coalesce(get("values", position - 1), lit(0.0))


def _features_with_bias(feature_count: int) -> Column:
    """Return the non-zero ``(indices, values)`` pairs up to index ``feature_count``, followed by the bias term."""
    entries = arrays_zip("indices", "values")
    nonzero = F.filter(
        entries,
        lambda entry: (entry["values"] != 0) & (entry["indices"] <= feature_count),
    )
    return array_append(
        nonzero,
        struct(lit(feature_count + 1).alias("indices"), lit(1.0).alias("values")),
    )


def with_bias(examples: DataFrame, feature_count: int) -> DataFrame:
    """Convert the features to ``vector_size``, ``feature_indices`` and ``feature_values``, appending a bias of 1.0."""
    return (
        examples.withColumns(
            {
                "vector_size": lit(feature_count + 1),
                "_pairs": _features_with_bias(feature_count),
            }
        )
        .withColumns(
            {
                "feature_indices": col("_pairs.indices"),
                "feature_values": col("_pairs.values"),
            }
        )
        .drop("indices", "values", "_pairs")
    )


def sparse_vector(feature_count: int) -> Column:
    """Convert an example to an MLlib sparse vector, with the bias term first and then the features in order.

    Spark has no built-in function for creating sparse vectors. A JSON round trip does it without a Python UDF.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(feature_count + 1).alias("size"),
        array_prepend("indices", 0).alias("indices"),
        array_prepend("values", 1.0).alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]


def dot_product(weights: Sequence[float]) -> Column:
    """Return the dot product of an example's features and ``weights``. Features without a weight contribute 0."""
    # The JSON is parsed once at planning time. A list passed to ``lit`` would be sent to the JVM element by element.
    weight_array = from_json(lit(json.dumps(list(weights))), "array<double>")
    terms = zip_with(
        "indices", "values", lambda index, value: get(weight_array, index - 1) * value
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + coalesce(term, lit(0.0)))


def log_loss(error: Column) -> Column:
    """Compute the log-loss from ``error``, the log-odds of the incorrect label, without overflow on large values."""
    return greatest(error, lit(0.0)) + log1p(exp(-F.abs(error)))
